"""JVM string semantics of the text measures, on hand-written posts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from postlens.functions import text as tx

CASES = [
    # text, tokens, chars, tag keys
    ("", [""], 0, []),
    (" ", [], 1, []),
    (" a", ["", "a"], 2, []),
    ("a  b", ["a", "", "b"], 4, []),
    ("a b  ", ["a", "b"], 5, []),
    ("a\n#b", ["a\n#b"], 4, []),
    ("hi \U0001F600", ["hi", "\U0001F600"], 5, []),
    ("# ##x #A, b#c", ["#", "##x", "#A,", "b#c"], 13, ["", "#x", "A,"]),
    ("café café", ["café", "café"], 10, []),
    ("\U0001F1EF\U0001F1F5", ["\U0001F1EF\U0001F1F5"], 4, []),
    ("＃tag #Go\t#go", ["＃tag", "#Go\t#go"], 12, ["Go\t#go"]),
    ("a b  ", ["a b"], 5, []),
    ("   x", ["", "", "", "x"], 4, []),
]


@pytest.fixture(scope="module")
def measured(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "id int, text string")
    toks = tx.tokens("text")
    return {r["id"]: r for r in df.select(
        "id", toks.alias("toks"), tx.n_chars("text").alias("n_chars"),
        tx.n_words(toks).alias("n_words"), tx.tag_keys(toks).alias("tags")).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_measures(measured, i):
    text, toks, chars, tags = CASES[i]
    row = measured[i]
    assert row["toks"] == toks
    assert row["n_words"] == len(toks)
    assert row["n_chars"] == chars
    assert row["tags"] == tags


def test_hash_buckets(spark):
    # known bucket ids of the signed Murmur3 x86 32-bit hash, seed 42
    expected = {"": 93372, "a": 73170, "good": 86168, "movie": 1305, "Movie": 23733,
                "bad.": 93935, "great": 54260, "é": 6806, "terrible!": 14876}
    df = spark.createDataFrame([(k,) for k in expected], "t string")
    got = {r["t"]: r["b"] for r in df.select("t", tx.hash_bucket("t").alias("b")).collect()}
    assert got == expected


def test_drop_one_cr(spark):
    df = spark.createDataFrame([("a\r",), ("a\r\r",), ("a\rb",), ("a",)], "l string")
    got = [r[0] for r in df.select(tx.drop_one_cr("l")).collect()]
    assert got == ["a", "a\r", "a\rb", "a"]
