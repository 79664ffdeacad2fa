import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postlens.llm import packing

ODD = ["a  b", "a   b", "\n\n x", " lead", "trail  ", "a\t b\r\n  c", "  nb   em", "it's  we'll", "é 日本語 😀 x",
       "", None, "<|endoftext|> <|endoftext|>", "x" * 5000, "word " * 9000, "tie", "tie"]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def whole():
    """Another library's tokenizer of the same vocabulary."""
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_equal_those_of_the_whole_text(vocabulary, whole):
    pick = random.Random(3)
    texts = [t or "" for t in ODD] + ["".join(pick.choices(list("ab'1.  \n\t é"), k=40)) for _ in range(300)]
    for text, ids in zip(texts, packing.word_encoder(vocabulary)(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("limits", [(2048, 128, 2048), (64, 3, 40)])
def test_every_id_lies_in_one_piece_and_no_limit_is_passed(table, vocabulary, whole, limits):
    rows = [(i, t, "s") for i, t in enumerate(ODD)] + [(100 + i, "some words " * (i % 40), "s") for i in range(700)]
    pieces = packing.pack(table(rows), "doc_id", F.col("text"), vocabulary, F.lit("two words"), *limits).collect()
    before = whole.encode("two words").ids
    docs, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        docs[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    for key, text, _ in rows:
        own = sorted(docs[key], key=lambda p: p.start)
        ids = before + whole.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == ids
        assert [p.start for p in own] == [0, *np.cumsum([p.length for p in own])[:-1]]
        assert {p.doc_tokens for p in own} == {len(ids)}
        assert sum(p.loss_tokens for p in own) == len(ids) - len(before)
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [0, *np.cumsum([p.length for p in own])[:-1]]
        assert sum(p.length for p in own) <= limits[0] and len(own) <= limits[1]
        assert sum(p.loss_tokens for p in own) <= limits[2]
    if limits[0] == 2048:
        lengths = [sum(p.length for p in own) for own in sequences.values()]
        assert sum(n & (n - 1) > 0 for n in lengths) <= 3


def test_an_empty_table(table, vocabulary):
    assert packing.pack(table([]), "doc_id", F.col("text"), vocabulary).collect() == []


def test_partitions_of_one_task_share_no_sequence_and_keys_stay_exact(spark, vocabulary):
    large = 2**60 + 1
    rows = [(large + i if i % 7 else None, "some words " * (i % 90)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    pieces = packing.pack(docs, "doc_id", F.col("text"), vocabulary).coalesce(1).collect()
    used = defaultdict(int)
    for p in pieces:
        used[p.sequence_id] += p.length
    assert max(used.values()) <= 2048
    assert {p.doc_id for p in pieces} == {k for k, _ in rows}
