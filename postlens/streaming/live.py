"""Feed statistics published while the stream runs.

After each micro-batch the stream publishes, for every period that the batch holds
posts of, the report of the last window that ended within that period.  Reports
are committed per batch and stream run like every other table of a stream, and the
last batch to publish a period is the one that readers see, so late posts correct
a report and a restart repeats none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.time import SECOND_US
from postlens.operators.feed_stats import live_reports
from postlens.sources.tables import FEED_SCHEMA, read_feed_stream
from postlens.streaming.batches import BatchTables, read_table
from postlens.streaming.partials import PartialsWriter, batch_partials, read_partials

PERIOD_S = 1800
NAMES = ["second_stats", "second_tags"]


class LivePublisher(PartialsWriter):
    """``foreachBatch`` callback: lands a batch's partials, then publishes reports."""

    def __init__(self, out_dir: str, period_s: int = PERIOD_S):
        super().__init__(out_dir, NAMES)
        self.out_dir, self.period_s = out_dir, period_s
        self.reports = BatchTables(f"{out_dir}/live")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        super().__call__(batch, batch_id)
        spark = batch.sparkSession
        parts = read_partials(spark, self.out_dir, NAMES)
        period = F.col("second_us") - F.pmod(F.col("second_us"), F.lit(self.period_s * SECOND_US))
        since = parts["second_stats"].where(F.col("batch_id") == batch_id).agg(F.min(period)).first()[0]
        if since is not None:
            recent = [parts[name].where(F.col("second_us") >= since) for name in NAMES]
            self.reports.write("reports", live_reports(*recent, self.period_s), batch_id)
            self.reports.commit(spark, batch_id)


def start_live_report(spark: SparkSession, feed_path: str, out_dir: str, processing_time: str = "1 second",
                      max_files_per_trigger: int | None = None, period_s: int = PERIOD_S):
    """Start the stream; with the same ``out_dir`` and period it resumes where it stopped."""
    return (read_feed_stream(spark, feed_path, max_files_per_trigger).writeStream
            .foreachBatch(LivePublisher(out_dir, period_s)).option("checkpointLocation", f"{out_dir}/_checkpoint")
            .trigger(processingTime=processing_time).start())


def read_live_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """The reports published so far, one row per period."""
    parts = batch_partials(spark.createDataFrame([], FEED_SCHEMA), NAMES)
    schema = live_reports(*[parts[name] for name in NAMES], PERIOD_S).schema
    found = read_table(spark, f"{out_dir}/live", "reports", schema, keep_batch_id=True)
    return (found.groupBy("as_of").agg(F.max_by(F.struct(*schema.fieldNames()), "batch_id").alias("r"))
            .select("r.*"))
