"""Epoch-aligned tumbling and sliding windows on epoch-second event times.

Sliding windows are computed from panes: rows are first counted per
(key, pane) where a pane is one slide long, which collapses the data with
map-side partial aggregation.  A pane's count enters the window ending
just after it and leaves ``size / slide`` windows later, so per key the
window counts only change at those points: a running sum over the change
points gives runs of windows with equal counts, and each run is expanded
where it lies.  The fan-out never reaches a shuffle or a hash aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import floor_div
from tidemark.operators.dealing import deal


def _check(size_s: int, slide_s: int) -> int:
    if size_s <= 0 or slide_s <= 0 or size_s % slide_s:
        raise ValueError("window size must be a positive multiple of the slide")
    return size_s // slide_s


def pane_counts(df: DataFrame, ts_col: str, keys: Sequence[str], slide_s: int,
                weight: Column | None = None, tasks: int | None = None) -> DataFrame:
    """Rows (or summed ``weight``) per key and pane ``[p*slide, (p+1)*slide)``."""
    agg = F.count(F.lit(1)) if weight is None else F.sum(weight)
    rows = deal(df.withColumn("pane", floor_div(ts_col, slide_s)), tasks, *keys, "pane")
    return rows.groupBy(*keys, "pane").agg(agg.cast("long").alias("n"))


def sliding_counts(df: DataFrame, ts_col: str, keys: Sequence[str], size_s: int, slide_s: int,
                   out_col: str = "count", tasks: int | None = None) -> DataFrame:
    """Rows per key in every window of ``size_s`` sliding by ``slide_s``.

    Returns ``keys``, ``window_end_s`` (epoch seconds) and ``out_col`` for
    every window holding at least one row.  Computed from the runs of
    :func:`sliding_count_runs`: only pane counts and change points are
    shuffled, and each run is expanded in place, so no (key, window) pair is
    hash-aggregated.  For large tables, ``tasks`` says how many tasks share
    the work.
    """
    runs = sliding_count_runs(df, ts_col, keys, size_s, slide_s, out_col, tasks)
    return expand_runs(runs, keys, slide_s, out_col)


def tumbling_counts(df: DataFrame, ts_col: str, keys: Sequence[str], size_s: int,
                    out_col: str = "count") -> DataFrame:
    """Rows per key in every epoch-aligned tumbling window of ``size_s``."""
    return (df.groupBy(*keys, ((floor_div(ts_col, size_s) + 1) * size_s).alias("window_end_s"))
            .agg(F.count(F.lit(1)).alias(out_col)))


def sliding_count_runs(df: DataFrame, ts_col: str, keys: Sequence[str], size_s: int, slide_s: int,
                       out_col: str = "count", tasks: int | None = None) -> DataFrame:
    """Sliding-window counts as runs of consecutive windows with equal count.

    A pane holding ``c`` rows adds ``c`` to the windows ending at panes
    ``p+1 .. p+n``: that is ``+c`` at ``p+1`` and ``-c`` at ``p+n+1``.  A running
    sum of these changes per key, ordered by window end, gives the count of
    every window, and it only changes at the change points, so each change
    point starts a run that lasts until the next one.  The work grows with
    the number of panes holding rows, not with ``size / slide``.

    Returns ``keys``, ``first_end_s``, ``last_end_s``, ``windows`` and ``out_col``.
    """
    n = _check(size_s, slide_s)
    panes = pane_counts(df, ts_col, keys, slide_s, tasks=tasks)
    enters = F.struct((F.col("pane") + 1).alias("_k"), F.col("n").alias("_d"))
    leaves = F.struct((F.col("pane") + n + 1).alias("_k"), (-F.col("n")).alias("_d"))
    changes = deal(panes, tasks, *keys).select(*keys, F.inline(F.array(enters, leaves)))
    points = changes.groupBy(*keys, "_k").agg(F.sum("_d").alias("_d")).where(F.col("_d") != 0)
    w = Window.partitionBy(*keys).orderBy("_k")
    runs = points.select(
        *keys, "_k",
        F.sum("_d").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_level"),
        F.lead("_k").over(w).alias("_next"))
    runs = runs.where(F.col("_level") > 0)
    return runs.select(
        *keys,
        (F.col("_k") * slide_s).alias("first_end_s"),
        ((F.col("_next") - 1) * slide_s).alias("last_end_s"),
        (F.col("_next") - F.col("_k")).alias("windows"),
        F.col("_level").cast("long").alias(out_col))


def expand_runs(runs: DataFrame, keys: Sequence[str], slide_s: int, out_col: str = "count",
                lo_s: Column | None = None, hi_s: Column | None = None) -> DataFrame:
    """One row per window end from ``sliding_count_runs`` output, optionally
    only for ends in ``(lo_s, hi_s]``."""
    first, last = F.col("first_end_s"), F.col("last_end_s")
    if lo_s is not None:
        first = F.greatest(first, (F.floor(lo_s / slide_s).cast("long") + 1) * slide_s)
    if hi_s is not None:
        last = F.least(last, F.floor(hi_s / slide_s).cast("long") * slide_s)
    live = runs.where(first <= last) if (lo_s is not None or hi_s is not None) else runs
    return live.select(*keys, F.explode(F.sequence(first, last, F.lit(slide_s).cast("long"))).alias("window_end_s"),
                       out_col)
