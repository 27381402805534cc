"""Page views and unique visitors per hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.hashing import BITMAP_BITS, HASH_SEED, bitmap_offset
from tidemark.functions.time import event_time, floor_div
from tidemark.operators.scan import running_sum
from tidemark.operators.windows import tumbling_counts
from tidemark.operators.trending import HOUR, VIEW, views

MAX_RELATIVE_SD = 0.01


def hour_end(ts_col: str = "ts", size_s: int = HOUR):
    return (floor_div(ts_col, size_s) + 1) * size_s


def page_views(behavior: DataFrame, kind: str | None = None, size_s: int = HOUR) -> DataFrame:
    """Rows per tumbling window; all behaviours unless ``kind`` is given.

    Partial counts are merged by Spark's two-phase aggregation, so each
    window has one total however many tasks counted it.
    """
    counts = tumbling_counts(views(behavior, kind), "ts", [], size_s, "views")
    return counts.select(event_time("window_end_s").alias("window_end"), "views")


def unique_visitors(behavior: DataFrame, size_s: int = HOUR) -> DataFrame:
    """Exact distinct viewing users per tumbling window."""
    return (views(behavior).groupBy(hour_end("ts", size_s).alias("we"))
            .agg(F.count_distinct("user_id").alias("visitors"))
            .select(event_time("we").alias("window_end"), "visitors"))


def visitor_offsets(behavior: DataFrame, size_s: int = HOUR, seed: int = HASH_SEED,
                    bits: int = BITMAP_BITS) -> DataFrame:
    """Distinct (window end, bitmap offset) pairs of the views: the set bits
    of each window's visitor bitmap."""
    return (views(behavior)
            .select(hour_end("ts", size_s).alias("we"), bitmap_offset("user_id", seed, bits).alias("offset"))
            .distinct())


def unique_visitors_bitmap(behavior: DataFrame, size_s: int = HOUR, seed: int = HASH_SEED,
                           bits: int = BITMAP_BITS) -> DataFrame:
    """Visitors per window counted as set bits of a one-hash bitmap.

    Users whose ids share an offset count once, so the count never exceeds
    the exact one.
    """
    return (visitor_offsets(behavior, size_s, seed, bits).groupBy("we")
            .agg(F.count(F.lit(1)).alias("visitors"))
            .select(event_time("we").alias("window_end"), "visitors"))


def unique_visitors_approx(behavior: DataFrame, size_s: int = HOUR, rsd: float = MAX_RELATIVE_SD) -> DataFrame:
    """Approximate distinct viewing users per window with a HyperLogLog++
    sketch of fixed size per window."""
    return (views(behavior).groupBy(hour_end("ts", size_s).alias("we"))
            .agg(F.approx_count_distinct("user_id", rsd).alias("visitors_est"))
            .select(event_time("we").alias("window_end"), "visitors_est"))


def unique_visitors_running(behavior: DataFrame, size_s: int = HOUR) -> DataFrame:
    """Visitor count of the current window after every view, in arrival order.

    Each user's first view of a window (smallest ``seq``) adds one; the
    running sum of these marks over ``seq`` is the count after each view.
    The first views come from a grouped minimum and the running sum from the
    bucketed scan, so a busy hour is not processed by one task.
    """
    v = views(behavior).select("user_id", "seq", hour_end("ts", size_s).alias("we"))
    firsts = v.groupBy("we", "user_id").agg(F.min("seq").alias("seq")).select("we", "seq", F.lit(1).alias("first"))
    marks = v.select("we", "seq", F.lit(0).alias("first")).unionByName(firsts)
    counted = running_sum(marks, F.col("first"), "seq", "visitors", partition_cols=["we"])
    return (counted.where(F.col("first") == 0)
            .select("seq", event_time("we").alias("window_end"), "visitors"))


def category_visitors(behavior: DataFrame, size_s: int = HOUR) -> DataFrame:
    """Views and exact distinct viewers per category and tumbling window."""
    rows = views(behavior, VIEW).where(F.col("category_id").isNotNull())
    return (rows.groupBy(hour_end("ts", size_s).alias("we"), "category_id")
            .agg(F.count(F.lit(1)).alias("views"), F.count_distinct("user_id").alias("visitors"))
            .select(event_time("we").alias("window_end"), "category_id", "views", "visitors"))
