"""Rows that an event-time stream with a bounded out-of-order delay drops.

A row is late when its event time is more than ``bound_s`` below the
largest event time among rows that arrived before it (smaller arrival
position).  The largest earlier event time is a prefix maximum over the
arrival order, computed with the bucketed scan so it stays parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.scan import prefix_max_before


def flag_late(df: DataFrame, ts_col: str, order_col: str, bound_s: int | Column,
              carried_max: Column | None = None, prev_col: str = "prev_max_ts",
              late_col: str = "late", partition_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``prev_col`` (largest earlier event time) and ``late_col``.

    ``carried_max`` is the largest event time seen before these rows, for
    use on one micro-batch of a stream.  With ``partition_cols`` only rows of
    the same partition count as earlier, as a topic has no order beyond it.
    """
    out = prefix_max_before(df, ts_col, order_col, prev_col, partition_cols)
    if carried_max is not None:
        out = out.withColumn(prev_col, F.greatest(F.col(prev_col), carried_max))
    return out.withColumn(late_col, F.coalesce(F.col(ts_col) < F.col(prev_col) - F.lit(bound_s), F.lit(False)))
