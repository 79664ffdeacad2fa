"""Words of one source only, against a count in plain Python.  The texts are made up."""

import unicodedata
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import functions as F

from postlens.operators.vocabulary import source_vocabulary, used_words
from postlens.plans import document_jobs


def _counted(rows):
    words = defaultdict(set)
    for source, text in rows:
        folded = unicodedata.normalize("NFKC", text or "").casefold()
        words[source] |= set("".join(c if unicodedata.category(c)[0] in "LM" else " " for c in folded).split())
    out = {}
    for source, own in words.items():
        only = own - set().union(*[w for s, w in words.items() if s != source])
        out[source] = (len(own), len(only), len(only) / len(own) if own else None)
    return out


def _seen(df):
    return {r["source"]: tuple(r)[1:] for r in df.collect()}


def test_odd_texts(spark):
    rows = [("a", "Straße STRASSE don't x1y"), ("a", "Straße"), ("b", "éte éte shared"), ("A", "shared ﬁne"),
            (None, "only here, SHARED"), (None, None), ("empty", None), ("digits", "12 _ 3")]
    df = spark.createDataFrame(rows, "source string, text string")
    assert _seen(source_vocabulary(df, F.col("source"), F.col("text"))) == _counted(rows)
    assert source_vocabulary(df.limit(0), F.col("source"), F.col("text")).count() == 0


def test_whole_table(spark, sf0001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("source", "text").collect()]
    assert _seen(document_jobs.source_vocabulary(spark, sf0001)) == _counted(rows)


def test_words_are_passed_on_in_small_batches():
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = [a + b + c for a in letters for b in letters for c in letters[:10]]
    texts = [" ".join(words[i:i + 20]) for i in range(0, len(words), 10)]
    sources = [None if i % 3 else "s" for i in range(len(texts))]
    batch = pa.RecordBatch.from_arrays([pa.array(sources), pa.array(texts)], ["source", "text"])
    got = list(used_words(7, 100)(iter([batch, batch.slice(0, 0)])))
    assert max(b.num_rows for b in got) <= 120
    assert {tuple(r.values()) for b in got for r in b.to_pylist()} == {
        (s, w) for s, t in zip(sources, texts, strict=True) for w in t.split()}
