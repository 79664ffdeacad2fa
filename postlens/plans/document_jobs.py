"""Jobs over ``<data_dir>/documents.parquet``."""

from __future__ import annotations

from pyspark.sql import functions as F

from postlens.operators import vocabulary
from postlens.sources.tables import table_path


def source_vocabulary(spark, data_dir):
    """Share of each source's words that occur in no other source: where it is high, a
    tokenizer fitted to the other sources serves badly."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return vocabulary.source_vocabulary(docs, F.col("source"), F.col("text"))
