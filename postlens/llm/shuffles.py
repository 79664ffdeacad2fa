"""Less disk for shuffles."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Up to so many ids are broadcast; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def release(spark: SparkSession) -> None:
    """Free the disk of finished shuffles.  Spark deletes their files once the driver has
    collected the plans that made them, which may otherwise take until the job's end."""
    gc.collect()
    spark._jvm.System.gc()


def listed(rows: DataFrame, ids: DataFrame, on: str | list[str], how: str = "left_semi") -> DataFrame:
    """The rows that are listed, or (left_anti) all others; a short list is sent to them."""
    few = ids.count() <= BROADCAST_ROWS
    return rows.join(F.broadcast(ids) if few else ids, on, how)
