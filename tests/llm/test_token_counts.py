import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from postlens.llm import token_counts


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_counts_equal_another_librarys_unigram_model(vocabulary):
    counter = token_counts.Counter(token_counts.zipf_pieces(vocabulary))
    items = [(p.decode("latin-1"), s) for p, s in counter.pieces.items()]
    other = Tokenizer(models.Unigram([*items, ("<none>", -99.0)], len(items), False))
    pick = random.Random(1)
    stems = ["the", "ing", "tion", "qz", "é", "日本", "\x00", "123", "Over"]
    words = [" " + "".join(pick.choices(stems, k=pick.randrange(1, 9))) for _ in range(500)]
    words += [" a", " ab", " abc", " abcd", " ab\x00", " " + "word" * 40]
    expected = [len(other.encode(w.encode().decode("latin-1")).ids) for w in words]
    assert counter.counts([w.encode() for w in words]) == expected
    assert [counter._single(w.encode()) for w in words] == expected


def test_documents(table, vocabulary, monkeypatch):
    monkeypatch.setattr(token_counts, "MEMORY", 3)
    texts = [None, "", "the of", "the of", "a  b", "x" * 70_000, "line\nnext line "]
    found = token_counts.token_counts(table([(i, t, "s") for i, t in enumerate(texts)]), "doc_id", F.col("text"),
                                      vocabulary).collect()
    got = {r.doc_id: (r.n_pretokens, r.n_tokens) for r in found}
    assert got[0] == got[1] == (0, 0)
    assert got[2] == got[3] == (2, 2)
    assert got[4][0] == 2 and got[5][0] == 1 and got[5][1] > 1000 and got[6][0] == 2
    assert token_counts.token_counts(table([]), "doc_id", F.col("text"), vocabulary).count() == 0
