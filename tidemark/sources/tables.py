"""Read the raw feeds as batch or streaming DataFrames with fixed schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.schemas import FEEDS


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read feed ``name`` stored as ``<base_dir>/<name>.parquet``.

    Column pruning and filter pushdown reach the Parquet scan, so callers
    select only what they use.
    """
    return spark.read.schema(FEEDS[name]).parquet(table_path(base_dir, name))


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Ask the path's own file system; raises if there is nothing at ``path``."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(target).isDirectory()


def read_table_stream(spark: SparkSession, base_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read feed ``name`` as a stream of the Parquet files in ``base_dir``.

    Files whose name is ``<name>.parquet`` or that lie in a folder
    ``<name>.parquet/`` are picked up in the order they appear, so a feed
    that is delivered as several files is consumed file by file.
    """
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(FEEDS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_folder(spark, path):
        return reader.option("recursiveFileLookup", "true").parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def read_text_lines(spark: SparkSession, path: str, value_col: str = "value") -> DataFrame:
    """Read text files as lines: ``line_id`` and the line text.

    ``line_id`` is unique and increases with the position of the line in its
    file and with the file order.  The parsers in
    :mod:`tidemark.sources.lines` and :mod:`tidemark.sources.access_log`
    take the result directly.
    """
    return spark.read.text(path).select(F.monotonically_increasing_id().alias("line_id"),
                                        F.col("value").alias(value_col))


def read_text_stream(spark: SparkSession, folder: str, value_col: str = "line",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the lines of text files as they appear in ``folder``, with the
    place of each line's file block; :func:`number_lines` puts a micro-batch in order.
    Lines end at a line feed only."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(folder).select(F.col("value").alias(value_col), F.struct(
        "_metadata.file_modification_time", "_metadata.file_path", "_metadata.file_block_start").alias("block"))


def number_lines(batch: DataFrame) -> DataFrame:
    """A micro-batch of :func:`read_text_stream` with ``line_id``, which
    follows the age of the files, their names and the lines' order in them.

    A task reads a block from top to bottom, so its counter gives the order
    within the block.  The blocks, a small table, are ranked and come first.
    """
    blocks = batch.select("block").distinct().select("block", F.row_number().over(Window.orderBy("block")).cast("long").alias("nth"))
    within = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    lines = batch.withColumn("within", within).join(blocks, "block")
    return lines.withColumn("line_id", F.shiftleft("nth", 33).bitwiseOR(F.col("within"))).drop("block", "nth", "within")
