"""Additive partial aggregates of the post feed, written per micro-batch.

Every feed statistic in this package is a merge of small, additive partial
tables ("partials").  A streaming job reads the landed feed, and for each
micro-batch computes the partials of just that batch and writes them into a
folder named after the batch id.  Readers merge the folders:

* counts and sums add up, HLL sketches union, per-second previews re-rank and
  per-pane top-k summaries combine with a bounded error;
* each batch's tables are committed per stream run
  (``postlens.streaming.batches``): a retry rewrites only its own run's
  folder, readers keep one committed run per batch, and the stream
  checkpoint records which batches are done, so a stop and restart neither
  loses nor repeats rows;
* late rows simply contribute to the partials of an older second, so nothing
  needs a watermark and no row is dropped for being late;
* the only state that grows is the partial tables, which are orders of
  magnitude smaller than the feed (one row per second, per second and tag,
  per pane and user, ...).

A bounded table is just one batch: ``batch_partials`` applies the same
functions to a DataFrame, so stream and batch results agree by construction.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.functions.time import SECOND_US, SLIDE_S, bucket_us
from postlens.operators.feed import measured
from postlens.streaming.batches import BatchTables, read_table
from postlens.sources.tables import FEED_SCHEMA, read_feed, read_feed_stream

# Counters kept per pane and micro-batch by the approximate top-k summary.
# The count error per window is at most N / (TOPK_COUNTERS + 1) = 0.001 N.  One more
# rank is read, and up to 1000 Spark limits each pane before the shuffle.
TOPK_COUNTERS = 999
# HLL sketch precision: 2^14 registers, about 0.8% relative standard error.
HLL_LG_K = 14
# A post is late when it arrives more than this many seconds after its
# poster's clock.
LATE_LAG_S = 60.0
# Posts kept per second for the preview.
PREVIEW_ROWS = 10


def _second(df: DataFrame) -> DataFrame:
    return df.withColumn("second_us", bucket_us("arrived_at", 1))


def _pane(df: DataFrame) -> DataFrame:
    return df.withColumn("pane_us", bucket_us("arrived_at", SLIDE_S))


def second_stats(posts: DataFrame) -> DataFrame:
    """Per second: posts, total UTF-16 characters and total words."""
    return (_second(posts).groupBy("second_us")
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.sum(F.col("n_chars").cast("long")).alias("chars"),
                 F.sum(F.col("n_words").cast("long")).alias("words")))


def second_tags(posts: DataFrame) -> DataFrame:
    """Per second and tag key: occurrences."""
    return (_second(posts).select("second_us", F.explode("tags").alias("tag"))
            .groupBy("second_us", "tag").agg(F.count(F.lit(1)).alias("n")))


def second_preview(posts: DataFrame) -> DataFrame:
    """Per second, its first posts by arrival then post id."""
    w = Window.partitionBy("second_us").orderBy("arrived_at", "post_id")
    return (_second(posts)
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= PREVIEW_ROWS)
            .select("second_us", "arrived_at", "post_id", "text", "n_chars",
                    "n_words", "tags"))


def pane_users_hll(posts: DataFrame) -> DataFrame:
    """Per pane: HLL sketch of authors."""
    return (_pane(posts).groupBy("pane_us")
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.hll_sketch_agg("user_id", HLL_LG_K).alias("users")))


def pane_tags_hll(posts: DataFrame) -> DataFrame:
    """Per pane: HLL sketch of tag keys, hashed because sketches ignore empty strings."""
    return (_pane(posts).select("pane_us", F.explode("tags").alias("tag"))
            .groupBy("pane_us")
            .agg(F.hll_sketch_agg(F.xxhash64("tag"), HLL_LG_K).alias("tags")))


def pane_lengths(posts: DataFrame) -> DataFrame:
    """Per pane: histogram of post lengths (exact, mergeable)."""
    return (_pane(posts).groupBy("pane_us", "n_chars")
            .agg(F.count(F.lit(1)).alias("posts")))


def pane_user_posts(posts: DataFrame) -> DataFrame:
    """Per pane and author: post rows."""
    return (_pane(posts).groupBy("pane_us", "user_id")
            .agg(F.count(F.lit(1)).alias("posts")))


def pane_lag(posts: DataFrame) -> DataFrame:
    """Per pane: posts, posts with a poster clock, late posts, greatest lag."""
    lag = (F.unix_micros("arrived_at") - F.unix_micros("created_at")) / F.lit(float(SECOND_US))
    return (_pane(posts).withColumn("lag", lag).groupBy("pane_us")
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.count("lag").alias("timed"),
                 F.count(F.when(F.col("lag") > LATE_LAG_S, 1)).alias("late"),
                 F.max("lag").alias("max_lag_s")))


def pane_tag_summary(posts: DataFrame) -> DataFrame:
    """Per pane, a top-k summary of tag counts with a residual bound.

    Rows hold the exact counts in this piece (pane and micro-batch) of its
    ``TOPK_COUNTERS`` most used tags.  Each also carries the piece's ``residual``
    (the next largest count, an upper bound for every tag left out); ``top``
    marks one row of each piece.
    """
    counts = (_pane(posts).select("pane_us", F.explode("tags").alias("tag"))
              .groupBy("pane_us", "tag").agg(F.count(F.lit(1)).alias("n")))
    pane = Window.partitionBy("pane_us")
    ranked = (counts.withColumn("rank", F.row_number().over(pane.orderBy(F.desc("n"), "tag")))
              .where(F.col("rank") <= TOPK_COUNTERS + 1))
    left_out = F.max(F.when(F.col("rank") == TOPK_COUNTERS + 1, F.col("n"))).over(pane)
    return (ranked.withColumn("residual", F.coalesce(left_out, F.lit(0)))
            .where(F.col("rank") <= TOPK_COUNTERS)
            .select("pane_us", "tag", "n", "residual", (F.col("rank") == 1).alias("top")))


PARTIALS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "second_stats": second_stats,
    "second_tags": second_tags,
    "second_preview": second_preview,
    "pane_users_hll": pane_users_hll,
    "pane_tags_hll": pane_tags_hll,
    "pane_lengths": pane_lengths,
    "pane_user_posts": pane_user_posts,
    "pane_lag": pane_lag,
    "pane_tag_summary": pane_tag_summary,
}


Partial = Callable[[DataFrame], DataFrame]


def _resolve(names: Iterable[str], extra: dict[str, Partial] | None = None) -> dict[str, Partial]:
    """Partial functions by name: built-in ones, or ones the caller supplies
    (such as scoring with a trained model)."""
    table = dict(PARTIALS)
    table.update(extra or {})
    names = list(names)
    unknown = [n for n in names if n not in table]
    if unknown:
        raise KeyError(f"unknown partials: {unknown}")
    return {n: table[n] for n in names}


def batch_partials(feed: DataFrame, names: Iterable[str],
                   extra: dict[str, Partial] | None = None) -> dict[str, DataFrame]:
    """Partials of a bounded feed, treated as one batch with id 0."""
    posts = measured(feed)
    return {n: fn(posts).withColumn("batch_id", F.lit(0).cast("long"))
            for n, fn in _resolve(names, extra).items()}


def partial_schema(spark: SparkSession, name: str,
                   extra: dict[str, Partial] | None = None) -> T.StructType:
    """Schema of a partial table (as read back, with ``batch_id``)."""
    empty = spark.createDataFrame([], FEED_SCHEMA)
    return batch_partials(empty, [name], extra)[name].schema


class PartialsWriter:
    """``foreachBatch`` callback: writes each requested partial of a
    micro-batch as a table of that batch, then commits the batch."""

    def __init__(self, out_dir: str, names: Iterable[str],
                 extra: dict[str, Partial] | None = None):
        self.tables = BatchTables(out_dir)
        self.partials = _resolve(names, extra)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        posts = measured(batch)
        # several partials share one tokenisation; a single one lets column
        # pruning skip what it does not read
        shared = len(self.partials) > 1
        if shared:
            posts = posts.drop("toks").persist()
        try:
            for name, fn in self.partials.items():
                self.tables.write(name, fn(posts), batch_id)
            self.tables.commit(batch.sparkSession, batch_id)
        finally:
            if shared:
                posts.unpersist()


def start_partials_stream(spark: SparkSession, feed_path: str, out_dir: str,
                          names: Iterable[str], *, available_now: bool = True,
                          processing_time: str | None = None,
                          max_files_per_trigger: int | None = None,
                          extra: dict[str, Partial] | None = None):
    """Start the streaming job that lands partials under ``out_dir``.

    ``available_now`` processes what has landed and stops; otherwise the job
    keeps running with the given ``processing_time`` trigger.  The checkpoint
    lives in ``out_dir/_checkpoint``; restarting with the same ``out_dir``
    resumes where the last committed batch ended.
    """
    stream = read_feed_stream(spark, feed_path, max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(PartialsWriter(out_dir, names, extra))
              .option("checkpointLocation", f"{out_dir}/_checkpoint"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_partials(spark: SparkSession, out_dir: str, names: Iterable[str],
                  extra: dict[str, Partial] | None = None) -> dict[str, DataFrame]:
    """Read partial tables back, as written by any number of micro-batches."""
    result = {}
    for name in _resolve(names, extra):
        schema = partial_schema(spark, name, extra)
        data = T.StructType([f for f in schema.fields if f.name != "batch_id"])
        result[name] = read_table(spark, out_dir, name, data, keep_batch_id=True)
    return result


def stream_partials(spark: SparkSession, feed_path: str, out_dir: str,
                    names: Iterable[str], extra: dict[str, Partial] | None = None,
                    **kwargs) -> dict[str, DataFrame]:
    """Run the partials stream over what has landed, then read the partials."""
    names = list(_resolve(names, extra))
    query = start_partials_stream(spark, feed_path, out_dir, names, extra=extra, **kwargs)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return read_partials(spark, out_dir, names, extra)


def table_partials(spark: SparkSession, feed_path: str,
                   names: Iterable[str]) -> dict[str, DataFrame]:
    """Partials of a landed feed read as a bounded table."""
    return batch_partials(read_feed(spark, feed_path), names)
