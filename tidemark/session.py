"""Session helpers: a configured SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def create_session(app_name: str = "tidemark", master: str | None = None,
                   shuffle_partitions: int | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings these jobs expect.

    Adaptive execution re-plans joins and coalesces shuffle partitions at
    run time, and splits skewed join partitions.  The session time zone is
    UTC so that printed timestamps read as UTC; the operators themselves do
    not depend on it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints and intermediate tables go below it, so that they
    survive the loss of an executor.  Without the setting, a local session
    gets a temporary folder; a cluster raises, since its executors would not
    see one another's files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local") and "cluster" not in spark.sparkContext.master:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job_name: str) -> str:
    """A fresh folder for one run of a job below the checkpoint root."""
    return os.path.join(checkpoint_root(spark), f"{job_name}-{uuid.uuid4().hex[:12]}")


@contextmanager
def dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark remove the shuffle files of each query in the ``with`` block as soon as it ends."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def write_and_read(df: DataFrame) -> DataFrame:
    """Write ``df`` once below the checkpoint root and read it back, so that
    later steps neither compute it again nor lose it with an executor.  The
    shuffle files behind it go at once."""
    path = new_run_dir(df.sparkSession, "table")
    with dropping_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
