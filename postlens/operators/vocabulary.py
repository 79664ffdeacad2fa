"""Words that only one source of documents uses."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.session import written

#: Texts that a task turns into Python strings at a time.
TEXTS = 64
#: Words that a task holds before it passes them on.
HELD = 50_000


def used_words(texts_at_once: int = TEXTS, held: int = HELD):
    """From record batches (source, text) to the words (source, word) in them: runs of
    letters and combining marks after NFKC and full case folding.  A word comes once for
    about ``held`` words of a task, so memory depends on neither the number nor the
    variety of texts.  Built in a closure, so it travels to executors by value."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import unicodedata

        import pyarrow as pa
        import regex
        word = regex.compile(r"[\p{L}\p{M}]+")
        found, n = {}, 0

        def pairs(kind: pa.DataType) -> Iterator[pa.RecordBatch]:
            for source, words in found.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([source], kind).take(pa.array([0] * len(words), pa.int32())), pa.array(words, pa.string())],
                    ["source", "word"])

        for batch in batches:
            kind = batch.column(0).type
            for at in range(0, batch.num_rows, texts_at_once):
                part = batch.slice(at, texts_at_once)
                for source, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    own = found.setdefault(source, set())
                    n -= len(own)
                    own.update(word.findall(unicodedata.normalize("NFKC", text or "").casefold()))
                    n += len(own)
                    if n >= held:
                        yield from pairs(kind)
                        found, n = {}, 0
        if n:
            yield from pairs(kind)

    return run


def source_vocabulary(docs: DataFrame, source: Column, text: Column) -> DataFrame:
    """Per source: distinct words, those that no other source uses, and their share (null
    without words).  Documents without a source are a source of their own; null texts have
    no words.  A word is counted once for each source before words are compared, so
    neither a large source nor a frequent word gathers in one task."""
    texts = docs.select(source.alias("source"), text.alias("text"))
    kind = texts.schema["source"].dataType.simpleString()
    used = written(texts.mapInArrow(used_words(), f"source {kind}, word string").distinct(), "source-words")
    own = (used.groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.any_value("source").alias("source")).where("n = 1")
           .groupBy("source").agg(F.count(F.lit(1)).alias("n")))
    none = F.lit(0).cast("long")
    counts = (docs.select(source.alias("source"), none.alias("words"), none.alias("own_words")).distinct()
              .union(used.groupBy("source").agg(F.count(F.lit(1)).alias("words"), none.alias("own_words")))
              .union(own.select("source", none, "n")))
    return (counts.groupBy("source").agg(F.sum("words").alias("words"), F.sum("own_words").alias("own_words"))
            .withColumn("own_share", F.when(F.col("words") > 0, F.col("own_words") / F.col("words"))))
