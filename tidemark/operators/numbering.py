"""Number the rows of a whole table without sorting it in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import write_and_read


def number_rows(df: DataFrame, order_by: Sequence[str], out_col: str = "position") -> DataFrame:
    """Add ``out_col``: 1, 2, 3 and so on over all rows, in ``order_by`` order.

    The rows are dealt into ranges, which are written once, since another
    run could cut them elsewhere.  The ranges' sizes, one row each, tell at
    which number each range begins; the rest is counted within the range.
    """
    ranged = write_and_read(df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id()))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    begins = sizes.select("_range", (F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order_by))
    return ranged.join(begins, "_range").withColumn(out_col, F.col("_before") + within).drop("_range", "_before")
