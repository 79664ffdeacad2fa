"""The operators applied to whole tables.  Every job is a function
``(spark, data_dir) -> DataFrame`` over ``<data_dir>/<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import (
    html_text,
    license_scan,
    line_dedup,
    mixing,
    near_duplicates,
    packing,
    periodic_runs,
    repetition,
    secret_scan,
    token_alignment,
    token_counts,
    toxicity,
    vector_search,
)
from postlens.sources.tables import table_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, a row per piece."""
    pieces = packing.pack(documents(spark, data_dir), "doc_id", F.col("text"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures of every document and whether it is fit for training."""
    failed, kept = repetition.verdict()
    found = repetition.repetition(documents(spark, data_dir), F.col("text"), doc_id=F.col("doc_id"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        failed.alias("base_failed"), kept.alias("kept"), "longest_repeat")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix at the sources' target weights takes."""
    mixed = mixing.mix(documents(spark, data_dir), "doc_id", mixing.word_count(F.col("text")), F.array("source"))
    return mixed.select("doc_id", "size", F.element_at("source_size", 1).alias("source_size"),
                        F.element_at("target", 1).alias("target"),
                        (F.col("size") * F.col("copies")).alias("taken"))


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under the unigram model."""
    return token_counts.token_counts(documents(spark, data_dir), "doc_id", F.col("text"),
                                     os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic.  A fifth of the ids is never learned
    from, so that scores there show the model's quality."""
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(~held_out)
    model = toxicity.fit(docs, labels, "doc_id", "text", "toxic")
    return toxicity.toxicity(docs, "doc_id", F.col("text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    return html_text.extract(pages, F.col("html")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in every document: how many of each strong kind, and where."""
    found = secret_scan.secrets(documents(spark, data_dir), "doc_id", F.col("text"))
    strong = F.filter("spans", lambda s: s["kind"] < secret_scan.STRONG)
    counts = [F.size(F.filter("spans", _of_kind(k))).cast("long").alias(f"n_{secret_scan.KINDS[k][0]}")
              for k in range(secret_scan.STRONG)]
    return found.select("doc_id", *counts, F.sha2(secret_scan.described(strong), 256).alias("base_sha256"),
                        secret_scan.described(F.col("spans")).alias("spans"))


def _of_kind(kind: int):
    return lambda span: span["kind"] == kind


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors of largest inner product with every twentieth vector, over
    components in whole sixty-fourths."""
    rows = spark.read.parquet(table_path(data_dir, "embeddings"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.when(finite, F.transform("embedding", lambda x: F.floor(64 * x.cast("double"))))
    return vector_search.search(rows, "vec_id", whole, F.col("vec_id") % 20 == 0).select(
        "query_id", "rank", F.col("item_id").alias("vec_id"), "score")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the first document of its class of near duplicates."""
    return near_duplicates.near_duplicates(documents(spark, data_dir), "doc_id", F.col("text"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of every document that repeat an earlier line of the table."""
    docs = documents(spark, data_dir)
    found = line_dedup.repeated_lines(docs, "doc_id", F.col("text")).withColumnRenamed("doc_id", "key")
    return docs.select("doc_id").join(found, F.col("doc_id").eqNullSafe(F.col("key")), "left").select(
        "doc_id", F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"), F.coalesce("removed", F.array().cast("array<int>")).alias("removed"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    found = token_alignment.align(documents(spark, data_dir), "doc_id", F.col("text"),
                                  os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document, its longest one, and what is left without
    their repeats, the two lists as digests."""
    found = periodic_runs.periodic_runs(docs, "doc_id", F.col("text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"), F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences and rights notices in every document."""
    found = license_scan.licenses(documents(spark, data_dir), "doc_id", F.col("text"))
    places, notices = F.transform("places", lambda p: p["start"]), F.transform("places", lambda p: p["label"])
    more = F.transform("found", lambda f: f["label"])
    score = F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max(F.transform("found", lambda f: f["score"])), F.lit(0.0)))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"), F.array_join(F.array_sort(F.array_distinct(notices)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(notices, more)), ",").alias("labels"), score.alias("score"))
