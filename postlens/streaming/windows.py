"""Window statistics published while the stream runs, and corrected for late posts.

A post belongs to the 5-minute windows around its own time (``created_at``, or
``arrived_at`` where that is null) and counts from its arrival on.  Every window is
published twice: ``first`` as of its end, ``final`` five minutes later.  A version holds
the window's posts that arrived before its ``as_of`` and never changes afterwards.

The stream keeps *cells*: totals and tag counts per half minute of posts' time and half
minute of arrival.  All versions end on a half minute, so cells are exact, and a version
is a sum of cells.  After each micro-batch the versions that the newest arrival has passed
are published, and cells that no coming version needs are left out of the next state.  The
state therefore holds the cells of some ten minutes (and of posts dated ahead), however
long the stream runs.

The rule for late posts: a post that lands after a version was published counts in the
versions of its windows that are still to come, if any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.time import LENGTH_S, SECOND_US, SLIDE_S, bucket_us, to_ts, window_starts_us
from postlens.operators.feed import measured
from postlens.operators.feed_stats import TOP_K, top_k
from postlens.sources.tables import FEED_SCHEMA, read_feed_stream
from postlens.streaming.batches import BatchTables, carried_values, read_table

LENGTH_US = LENGTH_S * SECOND_US
# The as_of of a window's versions, after its start.
VERSIONS = {"first": LENGTH_US, "final": 2 * LENGTH_US}
CELL = ["pane_us", "arrival_us", "tag"]


def window_cells(feed: DataFrame) -> DataFrame:
    """Counts per half minute of posts' time, half minute of arrival and tag.  The row
    with a null tag holds the posts themselves, with their characters and words."""
    posts = measured(feed).select(
        bucket_us(F.coalesce("created_at", "arrived_at"), SLIDE_S).alias("pane_us"),
        bucket_us("arrived_at", SLIDE_S).alias("arrival_us"), "n_chars", "n_words",
        F.explode(F.concat(F.array(F.lit(None).cast("string")), "tags")).alias("tag"))
    whole = F.col("tag").isNull()
    return posts.groupBy(*CELL).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(whole, F.col("n_chars")).cast("long")).alias("chars"),
        F.sum(F.when(whole, F.col("n_words")).cast("long")).alias("words"))


def merged_cells(cells: DataFrame) -> DataFrame:
    return cells.groupBy(*CELL).agg(*[F.sum(c).alias(c) for c in ("n", "chars", "words")])


def window_versions(cells: DataFrame, after_us: int | None = None, upto_us: int | None = None) -> DataFrame:
    """The versions with ``after_us < as_of <= upto_us`` that count a post: totals,
    truncated means and the ten most used tags."""
    as_of = F.col("window_us") + F.col("version.after")
    kinds = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(us).alias("after")) for name, us in VERSIONS.items()])
    due = F.col("arrival_us") < as_of
    if after_us is not None:
        due &= as_of > after_us
    if upto_us is not None:
        due &= as_of <= upto_us
    key = ["window_us", "version"]
    counts = (cells.withColumn("window_us", F.explode(window_starts_us("pane_us")))
              .withColumn("version", F.explode(kinds)).where(due)
              .groupBy(*key, "tag").agg(*[F.sum(c).alias(c) for c in ("n", "chars", "words")]))
    # the posts' own row ranks first, then the tags
    ranked = top_k(counts, key, [F.col("tag").isNotNull(), F.desc("n"), F.asc("tag")], TOP_K + 1)
    tags = F.sort_array(F.collect_list(F.when(F.col("tag").isNotNull(), F.struct("rank", "tag", "n"))))
    found = ranked.groupBy(*key).agg(
        F.max(F.when(F.col("tag").isNull(), F.col("n"))).alias("posts"),
        F.max("chars").alias("chars"), F.max("words").alias("words"), tags.alias("tags"))
    return found.select(
        to_ts("window_us").alias("window_start"), to_ts(F.col("window_us") + LENGTH_US).alias("window_end"),
        F.col("version.name").alias("version"), to_ts(as_of).alias("as_of"), "posts",
        F.expr("chars div posts").alias("avg_chars"), F.expr("words div posts").alias("avg_words"),
        F.transform("tags", lambda t: F.struct(t["tag"].alias("tag"), t["n"].alias("n"))).alias("top_tags"))


def _empty_cells(spark: SparkSession) -> DataFrame:
    return window_cells(spark.createDataFrame([], FEED_SCHEMA))


class WindowPublisher:
    """``foreachBatch`` callback: adds a batch to the cells and publishes what is due."""

    def __init__(self, out_dir: str, **tables):
        self.tables = BatchTables(out_dir, **tables)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, tables = batch.sparkSession, self.tables
        last = tables.before(spark, batch_id)
        clock = last.carried.get("clock_us")
        fresh = window_cells(batch)
        cells = tables.read(spark, last, "cells", fresh.schema).drop("batch_id")
        if clock is not None:
            cells = cells.where(F.col("pane_us") + VERSIONS["final"] > clock)
        cells = tables.write("cells", merged_cells(cells.unionByName(fresh)), batch_id, replace=True)
        reached = cells.agg(F.max("arrival_us")).first()[0]
        if reached is not None and (clock is None or reached > clock):
            tables.write("windows", window_versions(cells, clock, reached), batch_id)
            clock = reached
        tables.commit(spark, batch_id, {"clock_us": clock})


def start_window_reports(spark: SparkSession, feed_path: str, out_dir: str, every: str = "30 seconds",
                         max_files_per_trigger: int | None = None):
    """Start the stream, which publishes at the given interval; with the same ``out_dir``
    it resumes where it stopped.  A version appears with the first post that arrives at or
    after its ``as_of``."""
    return (read_feed_stream(spark, feed_path, max_files_per_trigger).writeStream
            .foreachBatch(WindowPublisher(out_dir)).option("checkpointLocation", f"{out_dir}/_checkpoint")
            .trigger(processingTime=every).start())


def read_window_reports(spark: SparkSession, out_dir: str, ended: bool = False) -> DataFrame:
    """The versions published so far; with ``ended``, also those still due, as they will
    be if no more posts come."""
    empty = _empty_cells(spark)
    found = read_table(spark, out_dir, "windows", window_versions(empty).schema)
    if not ended:
        return found
    cells = read_table(spark, out_dir, "cells", empty.schema)
    return found.unionByName(window_versions(cells, carried_values(spark, out_dir).get("clock_us")))
