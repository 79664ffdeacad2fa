"""Dense 1-based positions over a total order, computed without one task.

``row_number()`` over a window with no partition moves every row to a
single task.  ``global_rank`` instead range-partitions the rows on the order
key, fixes that layout with a reliable checkpoint (so recomputation after an
executor loss cannot move rows between partitions), counts rows per
partition, and adds to each row its position inside its partition plus the
rows of all earlier partitions.  Only the per-partition counts (one row per
partition) are combined in one place.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.session import ensure_checkpoint_dir


def global_rank(df: DataFrame, order: list[str], rank_col: str = "rank",
                group: list[str] | None = None,
                num_partitions: int | None = None) -> DataFrame:
    """Add ``rank_col``: position 1..n of each row in ``order`` (ascending),
    restarting within each ``group`` when given.  ``order`` (with ``group``)
    must be a total order: no two rows may share all its values."""
    group = group or []
    keys = group + order
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_mid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    # the id is (partition << 33) + position within the partition
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    within = laid_out.withColumn("_local", local)
    counts = within.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_n"),
                                                 F.min("_local").alias("_first"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    offsets = offsets.select("_pid", *group, "_offset", "_first")
    if not group:
        # one row per partition: a proven bound, so broadcast it
        offsets = F.broadcast(offsets)
    # with groups there are at most (partitions + groups) rows; leave the
    # join strategy to adaptive execution, which sees their real size
    ranked = within.join(offsets, ["_pid", *group])
    return (ranked.withColumn(rank_col, (F.col("_offset") + F.col("_local")
                                          - F.col("_first") + 1).cast("long"))
            .drop("_pid", "_mid", "_local", "_offset", "_first"))


def rank_by_ranges(df: DataFrame, key: str, rank_col: str = "rank", group: list[str] | None = None,
                   ranges: int | None = None) -> DataFrame:
    """Add ``rank_col``: position 1..n of each row by the number ``key``, restarting within
    each ``group``, of which there should be few.  ``key`` may not be null or repeat in a group.

    Unlike :func:`global_rank` it keeps no copy of the rows.  The limits of the ranges are
    chosen once, so a row's range depends on its key alone.  Two scans that read nothing but
    the keys choose the limits and count the rows of each range; then every range is ranked
    for itself."""
    group = group or []
    n = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = F.col(key).cast("double")  # rounding keeps the order
    limits = df.select(F.percentile_approx(place, [i / n for i in range(1, n)] or [0.5], 100 * n)).first()[0]
    split = Bucketizer(splits=[float("-inf"), *sorted(set(limits or [0.0])), float("inf")],
                       inputCol="_place", outputCol="_range")
    ranged = split.transform(df.withColumn("_place", place)).drop("_place")
    sizes = ranged.groupBy(*group, "_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*group, "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy(*group, "_range").orderBy(key))
    return (ranged.withColumn("_inside", inside).join(offsets, [*group, "_range"])
            .withColumn(rank_col, F.col("_before") + F.col("_inside")).drop("_range", "_inside", "_before"))
