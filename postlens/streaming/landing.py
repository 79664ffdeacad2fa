"""Landing the post feed: typed posts table, quarantine and upserts.

All three are written by one ``foreachBatch`` stream over the landed feed
with a declared schema.  Each micro-batch writes and commits its tables per
stream run (``postlens.streaming.batches``), and the stream checkpoint
records which batches are complete, so the tables hold every input row
exactly once across stops, restarts and retries.

* ``posts``: every row with text, values unchanged, copies kept;
* ``rejects``: rows without text, with reason ``no_text``;
* ``upserts``: per batch, each post id's earliest delivery and its number of
  deliveries.  Merging these (earliest arrival wins, deliveries add up) is
  associative and commutative, so the merged table is the same for any split
  of the input into batches and any order, and a replayed batch is read
  from one committed run instead of counting twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.operators.reposts import leads_to_withheld
from postlens.session import written
from postlens.sources.tables import FEED_SCHEMA, read_feed_stream
from postlens.streaming.batches import BatchTables, read_table

FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]
REJECT_SCHEMA = T.StructType(FEED_SCHEMA.fields + [T.StructField("reason", T.StringType())])
UPSERT_SCHEMA = T.StructType(FEED_SCHEMA.fields + [T.StructField("deliveries", T.LongType())])
TABLES = ("posts", "rejects", "upserts")


def rejects(feed: DataFrame) -> DataFrame:
    return feed.where(F.col("text").isNull()).withColumn("reason", F.lit("no_text"))


def upsert_partial(feed: DataFrame) -> DataFrame:
    """Per post id: the earliest delivery (all columns) and deliveries."""
    row = F.struct(*[F.col(c) for c in FEED_COLUMNS])
    return (feed.where(F.col("text").isNotNull()).groupBy("post_id")
            .agg(F.min_by(row, F.col("arrived_at")).alias("first"),
                 F.count(F.lit(1)).alias("deliveries"))
            .select("first.*", "deliveries"))


def merge_upserts(partials: DataFrame) -> DataFrame:
    """The posts table keyed by post id, from any number of upsert batches."""
    row = F.struct(*[F.col(c) for c in FEED_COLUMNS])
    return (partials.groupBy("post_id")
            .agg(F.min_by(row, F.col("arrived_at")).alias("first"),
                 F.sum("deliveries").alias("deliveries"))
            .select("first.*", "deliveries"))


class LandingWriter:
    """``foreachBatch`` callback writing the wanted tables of one batch."""

    def __init__(self, out_dir: str, names=TABLES):
        self.tables = BatchTables(out_dir)
        self.names = names

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        shared = len(self.names) > 1
        if shared:
            batch = batch.persist()
        try:
            outputs = {"posts": batch.where(F.col("text").isNotNull()),
                       "rejects": rejects(batch),
                       "upserts": upsert_partial(batch)}
            for name in self.names:
                self.tables.write(name, outputs[name], batch_id)
            self.tables.commit(batch.sparkSession, batch_id)
        finally:
            if shared:
                batch.unpersist()


def start_landing(spark: SparkSession, feed_path: str, out_dir: str, *, names=TABLES,
                  available_now: bool = True, processing_time: str | None = None,
                  max_files_per_trigger: int | None = None):
    """Start the landing stream; restarting with the same ``out_dir``
    resumes after the last committed batch."""
    writer = (read_feed_stream(spark, feed_path, max_files_per_trigger).writeStream
              .foreachBatch(LandingWriter(out_dir, names))
              .option("checkpointLocation", f"{out_dir}/_checkpoint"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_landing(spark: SparkSession, feed_path: str, out_dir: str, **kwargs) -> None:
    query = start_landing(spark, feed_path, out_dir, **kwargs)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def read_posts(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_table(spark, out_dir, "posts", FEED_SCHEMA)


def read_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_table(spark, out_dir, "rejects", REJECT_SCHEMA)


def read_upserted(spark: SparkSession, out_dir: str) -> DataFrame:
    return merge_upserts(read_table(spark, out_dir, "upserts", UPSERT_SCHEMA))


def purge_withheld(spark: SparkSession, out_dir: str) -> DataFrame:
    """Remove from the landed posts every row whose post is withheld or repeats a withheld
    one, directly or over other reposts; returns what was removed and why.

    Needs the tables ``posts`` and ``rejects`` and a stopped stream.  Readers see the table
    as it was or purged, never half.  A second purge finds nothing more to remove."""
    landed = read_posts(spark, out_dir)
    rejected = read_rejects(spark, out_dir).select(FEED_COLUMNS)
    hit = written(leads_to_withheld(landed.unionByName(rejected)), "withheld-posts")
    removed = written(landed.join(hit, "post_id").select("post_id", "arrived_at", "withheld_id", "steps"), "purged-posts")
    if not removed.isEmpty():
        BatchTables(out_dir).replace_table(spark, "posts", landed.join(hit, "post_id", "left_anti").select(FEED_COLUMNS))
    return removed
