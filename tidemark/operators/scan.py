"""Running aggregates over an ordered column that stay parallel on hot keys.

A window function partitioned by a key sends the whole key to one task.
When a key can hold a large share of the rows (one hour of a busy site, one
flooding user) the ordered column is cut into buckets instead:

1. aggregate each (key, bucket) - a small table with partial aggregation;
2. carry the aggregate of all earlier buckets of the key with a window over
   that small table;
3. finish inside each (key, bucket) with an ordinary window function and
   combine it with the carried value.

Step 3 is partitioned by (key, bucket), so a hot key is spread over many
tasks.  The bucket width is derived from the data in the same plan, by a
scalar subquery rather than an action on the driver: the ordered column's
range divided into at most ``max_buckets`` parts of roughly
``rows_per_bucket`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_scan_bucket"


def _with_bucket(df: DataFrame, order_col: str, rows_per_bucket: int, max_buckets: int) -> DataFrame:
    """Add an equal-width range bucket over ``order_col`` (a whole number).

    The lowest value and the width come from one scalar subquery over the
    same input, evaluated once per query.
    """
    n_buckets = F.least(F.lit(max_buckets),
                        F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(rows_per_bucket)))).cast("long")
    width = F.greatest(F.lit(1), F.ceil((F.max(order_col) - F.min(order_col) + 1) / n_buckets)).cast("long")
    stats = df.agg(F.struct(F.min(order_col).alias("lo"), width.alias("w"))).scalar()
    return df.withColumn(_B, F.floor((F.col(order_col) - stats["lo"]) / stats["w"]).cast("long"))


def prefix_max_before(df: DataFrame, value_col: str, order_col: str, out_col: str,
                      partition_cols: Sequence[str] = (), rows_per_bucket: int = 50_000,
                      max_buckets: int = 65536) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` among rows of the same
    partition whose ``order_col`` is strictly smaller (NULL when none)."""
    keys = list(partition_cols)
    b = _with_bucket(df, order_col, rows_per_bucket, max_buckets)
    per_bucket = b.groupBy(*keys, _B).agg(F.max(value_col).alias("_bmax"))
    carried = per_bucket.select(
        *keys, _B,
        F.max("_bmax").over(Window.partitionBy(*keys).orderBy(_B)
                            .rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    # Without partition columns the carried table has at most max_buckets rows.
    carried = F.broadcast(carried) if not keys else carried
    inner = Window.partitionBy(*keys, _B).orderBy(order_col).rangeBetween(Window.unboundedPreceding, -1)
    return (b.join(carried, on=[*keys, _B], how="left")
            .withColumn(out_col, F.greatest(F.col("_carry"), F.max(value_col).over(inner)))
            .drop(_B, "_carry"))


def running_sum(df: DataFrame, value: Column, order_col: str, out_col: str,
                partition_cols: Sequence[str] = (), rows_per_bucket: int = 50_000,
                max_buckets: int = 65536) -> DataFrame:
    """Add ``out_col``: the sum of ``value`` over rows of the same partition
    whose ``order_col`` is at most this row's (rows with equal order values
    see each other)."""
    keys = list(partition_cols)
    b = _with_bucket(df.withColumn("_v", value), order_col, rows_per_bucket, max_buckets)
    per_bucket = b.groupBy(*keys, _B).agg(F.sum("_v").alias("_bsum"))
    carried = per_bucket.select(
        *keys, _B,
        F.coalesce(F.sum("_bsum").over(Window.partitionBy(*keys).orderBy(_B)
                                       .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_carry"))
    carried = F.broadcast(carried) if not keys else carried
    inner = Window.partitionBy(*keys, _B).orderBy(order_col).rangeBetween(Window.unboundedPreceding, 0)
    return (b.join(carried, on=[*keys, _B], how="left")
            .withColumn(out_col, (F.col("_carry") + F.sum("_v").over(inner)).cast("long"))
            .drop(_B, "_carry", "_v"))


def rank_within(df: DataFrame, partition_cols: Sequence[str], ts_col: str, tie_col: str,
                out_col: str, bucket_s: int = 3600) -> DataFrame:
    """Add ``out_col``: 1-based position of each row within its partition in
    (``ts_col``, ``tie_col``) order, computed on (partition, time bucket)
    pieces so that a partition with very many rows is spread over tasks."""
    keys = list(partition_cols)
    b = df.withColumn(_B, F.floor(F.col(ts_col) / F.lit(bucket_s)).cast("long"))
    per_bucket = b.groupBy(*keys, _B).agg(F.count(F.lit(1)).alias("_bn"))
    carried = per_bucket.select(
        *keys, _B,
        F.coalesce(F.sum("_bn").over(Window.partitionBy(*keys).orderBy(_B)
                                     .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_carry"))
    inner = Window.partitionBy(*keys, _B).orderBy(ts_col, tie_col)
    return (b.join(carried, on=[*keys, _B], how="inner")
            .withColumn(out_col, (F.col("_carry") + F.row_number().over(inner)).cast("long"))
            .drop(_B, "_carry"))


def with_previous(df: DataFrame, partition_cols: Sequence[str], ts_col: str, tie_col: str,
                  cols: Sequence[str], n: int = 1, bucket_s: int = 3600, prefix: str = "prev",
                  keep_bucket: bool = False) -> DataFrame:
    """Add ``<prefix><k>_<col>``: the value of ``col`` on the row ``k`` places
    earlier (``k`` = 1..n) within the partition in (``ts_col``, ``tie_col``)
    order, NULL when there is none.

    Rows are ordered inside (partition, time bucket) pieces; the first ``n``
    rows of a piece take their predecessors from the last ``n`` rows of the
    nearest earlier pieces, which are carried with a window over a table of
    at most ``n`` rows per piece.  A partition with very many rows is
    therefore spread over its time buckets.  With ``keep_bucket`` the
    bucket column stays, for :func:`last_marked_before` to reuse.
    """
    keys = list(partition_cols)
    fields = [ts_col, tie_col, *[c for c in cols if c not in (ts_col, tie_col)]]
    w_in = Window.partitionBy(*keys, _B).orderBy(ts_col, tie_col)
    b = (df.withColumn(_B, F.floor(F.col(ts_col) / F.lit(bucket_s)).cast("long"))
         .withColumn("_i", F.row_number().over(w_in))
         .withColumn("_cnt", F.count(F.lit(1)).over(Window.partitionBy(*keys, _B))))
    tails = (b.where(F.col("_i") > F.col("_cnt") - n).groupBy(*keys, _B)
             .agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("_tail")))
    carried = tails.select(
        *keys, _B,
        F.flatten(F.collect_list("_tail").over(Window.partitionBy(*keys).orderBy(_B).rowsBetween(-n, -1)))
        .alias("_carry"))
    out = b.join(carried, on=[*keys, _B], how="left")
    m = F.coalesce(F.size("_carry"), F.lit(0))
    for k in range(1, n + 1):
        pos = m - (F.lit(k) - F.col("_i"))
        from_carry = F.when((F.col("_i") <= k) & (pos >= 1), F.try_element_at(F.col("_carry"), pos.cast("int")))
        for c in cols:
            out = out.withColumn(f"{prefix}{k}_{c}",
                                 F.when(F.col("_i") > k, F.lag(c, k).over(w_in)).otherwise(from_carry[c]))
    out = out.drop("_i", "_cnt", "_carry")
    return out if keep_bucket else out.drop(_B)


def last_marked_before(df: DataFrame, partition_cols: Sequence[str], ts_col: str, tie_col: str,
                       mark: Column, out_col: str, bucket_s: int = 3600,
                       value: Column | None = None) -> DataFrame:
    """Add ``out_col``: (ts, tie) of the latest row at or before each row, in
    (``ts_col``, ``tie_col``) order within the partition, for which ``mark``
    holds, with that row's ``value`` if one is asked for.  Computed per (partition, time bucket) with the latest mark of
    earlier buckets carried over, like :func:`with_previous`; a bucket
    column left by ``with_previous(keep_bucket=True)`` is reused, so the
    rows are not shuffled again."""
    keys = list(partition_cols)
    marked = F.when(mark, F.struct(F.col(ts_col).alias("ts"), F.col(tie_col).alias("tie"),
                                   *([] if value is None else [value.alias("value")])))
    b = df if _B in df.columns else df.withColumn(_B, F.floor(F.col(ts_col) / F.lit(bucket_s)).cast("long"))
    b = b.withColumn("_m", marked)
    w_in = Window.partitionBy(*keys, _B).orderBy(ts_col, tie_col).rowsBetween(Window.unboundedPreceding, 0)
    per_bucket = b.groupBy(*keys, _B).agg(F.max("_m").alias("_bm"))
    carried = per_bucket.select(
        *keys, _B,
        F.max("_bm").over(Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry"))
    return (b.join(carried, on=[*keys, _B], how="left")
            .withColumn(out_col, F.coalesce(F.max("_m").over(w_in), F.col("_carry")))
            .drop(_B, "_m", "_carry"))
