"""Session construction and shared work folders.

Jobs that need to cut lineage or keep streaming state write under the folder
the cluster names in ``spark.checkpoint.dir``.  That folder must be shared by
all executors (HDFS, S3, a network mount); it is read from the session and
only set here when it is missing on a local-mode session, as in tests.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app: str = "postlens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings these jobs assume (UTC, AQE on)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a private temporary folder;
    a cluster session without one is a configuration error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder that all "
                "executors share")
        root = tempfile.mkdtemp(prefix="postlens-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/postlens/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str, out_dir: str | None = None) -> DataFrame:
    """Write a result table to the new folder ``out_dir`` (by default one under the
    checkpoint root), log where it is, and read it back."""
    path = out_dir or fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    log.info("%s written to %s", name, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def briefly_written(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """A table that is written to a new folder for the ``with`` block and removed after it."""
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    try:
        yield written(df, name, path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: point the context at the root."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{checkpoint_root(spark)}/postlens/rdd")
