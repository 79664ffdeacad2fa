"""Declared schemas and readers for the three landed inputs.

* ``feed_posts``: one row per delivered post, the stream's time is
  ``arrived_at``;
* ``geo_lines`` and ``review_lines``: one row per physical line of landed
  text files, keyed by ``line_id`` in file order.

Schemas are declared, never inferred, so a stream can start on an empty
folder and a batch read never scans the data to guess types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEED_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("repost_of", T.LongType()),
])

LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """The post feed as a bounded table."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def _stream_root(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Folder to watch and file-name filter for a stream over ``path``.

    A landing folder is watched as is.  A single landed file is watched
    through its parent folder, restricted to that file name, since the file
    stream source lists folders.
    """
    path = path.rstrip("/")
    name = path.rsplit("/", 1)[-1]
    first = spark.read.format("binaryFile").load(path).select("path").first()
    if first and first["path"].endswith("/" + name):
        return path.rsplit("/", 1)[0] or "/", name
    return path, None


def read_feed_stream(spark: SparkSession, path: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The post feed as an unbounded stream of landed parquet files."""
    root, name = _stream_root(spark, path)
    reader = spark.readStream.schema(FEED_SCHEMA)
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(root)


def read_lines(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """Raw text lines (geo or review) as landed, one row per line.  ``partitions``
    deals the lines over so many tasks, for files that cannot be split."""
    lines = spark.read.schema(LINES_SCHEMA).parquet(path)
    return lines.repartition(partitions) if partitions else lines


def read_text_lines(spark: SparkSession, path: str, source_file: Column | None = None) -> DataFrame:
    """Folders of plain text files as numbered lines, the table that
    :func:`read_lines` reads: line_id, source_file, line_no, line.

    Lines end at a line feed, a carriage return, or a return and a feed.  Line numbers
    follow each file's order, line ids the order of files and lines.  Large files
    are read in parallel blocks: the lines of each block are counted first, and
    only a row per block is put in order in one place.  ``source_file`` makes a
    file's name of its ``_metadata`` (by default its path)."""
    named = F.col("_metadata.file_path") if source_file is None else source_file
    lines = (spark.read.option("recursiveFileLookup", True).text(path)
             .select(named.alias("source_file"), F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("at"), F.col("value").alias("line")))
    blocks = lines.groupBy("source_file", "block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    order = Window.orderBy("source_file", "block").rowsBetween(Window.unboundedPreceding, -1)
    in_file = (Window.partitionBy("source_file").orderBy("block")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = blocks.select("source_file", "block", "first", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("before"),
                            F.coalesce(F.sum("n").over(in_file), F.lit(0)).alias("in_file"))
    place = F.col("at") - F.col("first") + 1
    return lines.join(offsets, ["source_file", "block"]).select(
        (F.col("before") + place).alias("line_id"), "source_file", (F.col("in_file") + place).alias("line_no"), "line")
