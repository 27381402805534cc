"""Cut long plans by writing tables to the folder that all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root, dropping_shuffles


_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_USUAL_BATCH_BYTES = "67108864b"
SMALL_BATCH = "4m"


def small_batches(spark: SparkSession) -> None:
    """Pass texts to Python a few megabytes at a time, unless the session has a batch size of its own.

    Spark's usual batches of texts are held several times over, outside the heap and in the Python worker.
    """
    if spark.conf.get(_BATCH_BYTES) == _USUAL_BATCH_BYTES:
        spark.conf.set(_BATCH_BYTES, SMALL_BATCH)


def _write(df: DataFrame, path: str) -> DataFrame:
    """Write a table and read it back; the shuffle files behind it are of no more use and go at once."""
    spark = df.sparkSession
    small_batches(spark)
    with dropping_shuffles(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _new_path(spark: SparkSession) -> str:
    return f"{checkpoint_root(spark)}/tidemark-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once and read it back, so later steps neither recompute it nor lose it with an executor."""
    return _write(df, _new_path(df.sparkSession))


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Give a function like ``materialize`` whose tables are deleted at the end of the ``with`` block.

    Whatever is made from them must be written before that.
    """
    folder = _new_path(spark)
    try:
        yield lambda df: _write(df, f"{folder}/{uuid.uuid4().hex}")
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def in_ranges(table: DataFrame, key: str, step: Callable[[DataFrame], DataFrame], keep: Callable[[DataFrame], DataFrame], ranges: int = 4) -> DataFrame:
    """Apply ``step``, which groups or joins by ``key``, to one range of the key's hashes after the other.

    Only one range at a time takes up disk for its shuffles; all ranges together hold every row.
    """
    part = F.pmod(F.xxhash64(key), F.lit(ranges))
    return reduce(DataFrame.union, [keep(step(table.where(part == i))) for i in range(ranges)])


def keyed(documents: DataFrame) -> DataFrame:
    """Write documents once as ``row_id`` (in table order) and ``doc``, a struct of all their columns.

    Every row keeps its own key, also where ids repeat or are null, and no column can clash with an operator's own.
    """
    return materialize(documents.select(F.monotonically_increasing_id().alias("row_id"), F.struct("*").alias("doc")))
