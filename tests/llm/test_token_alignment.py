import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postlens.llm import token_alignment

TEXTS = ["plain words, plain words", "it's  two spaces", " leading", "trailing ", "tab\tand\n\n  lines \n x", "日本語 é 😀 ﬁ", "a ▁ b",
         "", None, "<|endoftext|> <s> </s>", "x" * 3000, "many words " * 4000, "tie", "tie", "nb  sp", "  ", "\x00 \x01"]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]


def aligned(texts, folder):
    """The same by other libraries' whole-text encoding and plain sets of ends."""
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    tokens = [token_alignment.first_vocabulary(os.path.join(folder, "byte_bpe_50k.tiktoken"))[1],
              token_alignment.second_vocabulary(os.path.join(folder, "piece_bpe_32k.model"))[1]]
    found, counts = [], Counter()
    for text in texts:
        ids = [first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)] if text else [[], []]
        if any(b"".join(t[i] for i in own) != f" {text}".encode() for own, t in zip(ids, tokens, strict=True)):
            ids = [[], []]
        ends = [dict(zip(np.cumsum([len(t[i]) for i in own]).tolist(), range(len(own)), strict=True)) for own, t in zip(ids, tokens, strict=True)]
        links, groups, at = [], [], [0, 0]
        for end in sorted(ends[0].keys() & ends[1].keys()):
            stop = [e[end] + 1 for e in ends]
            groups.append("|".join(",".join(map(str, own[i:j])) for own, i, j in zip(ids, at, stop, strict=True)))
            links.append((ids[0][stop[0] - 1], ids[1][stop[1] - 1]))
            at = stop
        counts.update(links)
        found.append((len(ids[0]), len(ids[1]), links, ";".join(groups)))
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    return [(a, b, len(links), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), groups)
            for a, b, links, groups in found]


def test_alignment_equals_that_of_whole_texts(table, files):
    pick = random.Random(5)
    texts = TEXTS + ["".join(pick.choices("abe' .\n\té1", k=30)) for _ in range(100)]
    df = token_alignment.align(table([(i, t, "s") for i, t in enumerate(texts)]), "doc_id", F.col("text"), *files)
    assert [tuple(r)[1:] for r in sorted(df.collect())] == aligned(texts, os.path.dirname(files[0]))


def test_null_and_large_ids_stay_and_an_empty_table_gives_none(table, files):
    df = token_alignment.align(table([(None, "x", "s"), (2**60 + 1, "x", "s")]), "doc_id", F.col("text"), *files)
    assert {r.doc_id for r in df.collect()} == {None, 2**60 + 1}
    assert token_alignment.align(table([]), "doc_id", F.col("text"), *files).collect() == []


@pytest.mark.parametrize("piece", [1, 2, 5, 1000])
def test_pieces_of_any_size_find_all_shared_ends(piece):
    pick = random.Random(piece)
    for _ in range(300):
        a, b = (np.array(sorted(pick.sample(range(50), pick.randrange(40))), int) for _ in range(2))
        i, j = token_alignment.shared_ends(a, b, piece)
        assert a[i].tolist() == b[j].tolist() == sorted(set(a.tolist()) & set(b.tolist()))
