"""Trending items and categories over sliding hour windows.

Views are behaviour rows whose ``behavior`` equals ``pv`` exactly.  Counts
per item come from pane counts fanned out to their windows; the ranking
keeps the top rows per window with a group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import leaderboard
from tidemark.functions.time import event_time, utc_text
from tidemark.operators.dealing import deal
from tidemark.operators.ranking import top_n
from tidemark.operators.windows import sliding_counts

HOUR = 3600
FIVE_MINUTES = 300
VIEW = "pv"


def views(behavior: DataFrame, kind: str | None = VIEW) -> DataFrame:
    """Rows of one behaviour kind, compared exactly (``None`` keeps all rows)."""
    return behavior if kind is None else behavior.where(F.col("behavior") == F.lit(kind))


def key_views_sliding(rows: DataFrame, key: str, size_s: int = HOUR, slide_s: int = FIVE_MINUTES,
                      out_col: str = "views", tasks: int | None = None) -> DataFrame:
    """Rows per ``key`` in every sliding window: ``window_end`` TIMESTAMP, key, count."""
    counts = sliding_counts(rows, "ts", [key], size_s, slide_s, out_col, tasks)
    return counts.select(event_time("window_end_s").alias("window_end"), key, out_col)


def item_views_sliding(behavior: DataFrame, size_s: int = HOUR, slide_s: int = FIVE_MINUTES,
                       tasks: int | None = None) -> DataFrame:
    """View count of every item in every sliding window."""
    return key_views_sliding(views(behavior).select("item_id", "ts"), "item_id", size_s, slide_s, tasks=tasks)


def top_keys(counts: DataFrame, key: str, count_col: str = "views", n: int = 5,
             rank_col: str = "rank") -> DataFrame:
    """Top ``n`` keys per window by count descending, then key ascending."""
    return top_n(counts, ["window_end"], [F.col(count_col).desc(), F.col(key).asc()], n, rank_col)


def hot_items(behavior: DataFrame, n: int = 5, size_s: int = HOUR, slide_s: int = FIVE_MINUTES,
              tasks: int | None = None) -> DataFrame:
    """Top ``n`` viewed items per sliding window: window_end, rank, item_id, views."""
    ranked = top_keys(item_views_sliding(behavior, size_s, slide_s, tasks), "item_id", n=n)
    return ranked.select("window_end", F.col("rank").cast("int"), "item_id", "views")


def hot_categories(behavior: DataFrame, n: int = 5, size_s: int = HOUR, slide_s: int = FIVE_MINUTES,
                   tasks: int | None = None) -> DataFrame:
    """Top ``n`` viewed categories per sliding window (views with a category)."""
    rows = views(behavior).where(F.col("category_id").isNotNull()).select("category_id", "ts")
    ranked = top_keys(key_views_sliding(rows, "category_id", size_s, slide_s, tasks=tasks), "category_id", n=n)
    return ranked.select("window_end", F.col("rank").cast("int"), "category_id", "views")


def hopping_counts(behavior: DataFrame, size_s: int = HOUR, slide_s: int = FIVE_MINUTES,
                   tasks: int | None = None) -> DataFrame:
    """Rows per item in every hopping window over all behaviours: item_id, window_end, cnt."""
    counts = key_views_sliding(behavior.select("item_id", "ts"), "item_id", size_s, slide_s, "cnt", tasks)
    return counts.select("item_id", "window_end", "cnt")


def item_leaderboard(top: DataFrame) -> DataFrame:
    """Printable board per window from ``hot_items`` rows.

    The header is ``window end:`` and the window end in UTC with a ``.0``
    fraction; each rank prints as ``NO:r\\titem:id\\tviews:n``.
    """
    grouped = top.groupBy("window_end").agg(
        F.array_sort(F.collect_list(F.struct("rank", "item_id", "views"))).alias("entries"))
    header = F.concat(F.lit("window end:"), utc_text(F.unix_seconds("window_end")), F.lit(".0"))
    return grouped.select("window_end", leaderboard(header, F.col("entries"), "item", "item_id").alias("board"))


def hot_items_approx(behavior: DataFrame, n: int = 5, max_items_tracked: int = 10000,
                     size_s: int = HOUR, slide_s: int = FIVE_MINUTES) -> DataFrame:
    """Approximate top ``n`` items per sliding window with bounded memory.

    A frequent-items sketch of at most ``max_items_tracked`` counters is
    built per pane, the sketches of the ``size / slide`` panes of a window
    are merged, and the top ``n`` estimates are read from the merged sketch.
    Memory per window is bounded by the sketch size, however many items the
    window holds.  Estimates never undercount; the overcount is bounded by
    a small fraction of the window's views that shrinks as
    ``max_items_tracked`` grows.
    """
    if size_s % slide_s:
        raise ValueError("window size must be a multiple of the slide")
    k = size_s // slide_s
    rows = views(behavior).select("item_id", F.floor(F.col("ts") / slide_s).cast("long").alias("pane"))
    sketches = rows.groupBy("pane").agg(
        F.expr(f"approx_top_k_accumulate(item_id, {max_items_tracked})").alias("sketch"))
    fanned = sketches.select(F.explode(F.sequence(F.col("pane") + 1, F.col("pane") + k)).alias("end_idx"), "sketch")
    merged = fanned.groupBy("end_idx").agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"))
    top = merged.select(
        event_time(F.col("end_idx") * slide_s).alias("window_end"),
        F.expr(f"approx_top_k_estimate(sketch, {max(n * 4, n + 16)})").alias("top"))
    exploded = top.select("window_end", F.explode("top").alias("e")).select(
        "window_end", F.col("e.item").alias("item_id"), F.col("e.count").alias("views_est"))
    ranked = top_n(exploded, ["window_end"], [F.col("views_est").desc(), F.col("item_id").asc()], n)
    return ranked.select("window_end", F.col("rank").cast("int"), "item_id", "views_est")


def item_behavior_daily(behavior: DataFrame, offset_s: int = 8 * 3600) -> DataFrame:
    """Per item and local day: views, carts, favs, buys and distinct buyers."""
    from tidemark.functions.time import local_day

    kinds = behavior.where(F.col("behavior").isin("pv", "cart", "fav", "buy"))
    b = F.col("behavior")
    return (kinds.groupBy("item_id", local_day("ts", offset_s).alias("day"))
            .agg(F.count(F.when(b == "pv", 1)).alias("views"),
                 F.count(F.when(b == "cart", 1)).alias("carts"),
                 F.count(F.when(b == "fav", 1)).alias("favs"),
                 F.count(F.when(b == "buy", 1)).alias("buys"),
                 F.count_distinct(F.when(b == "buy", F.col("user_id"))).alias("buyers")))


def dedup_behavior(behavior: DataFrame, tasks: int | None = None) -> DataFrame:
    """Drop re-sent copies: rows equal in every field but ``seq`` (nulls
    equal), keeping the first arrival."""
    keys = ["user_id", "item_id", "category_id", "behavior", "ts"]
    return deal(behavior, tasks, "user_id", "item_id", "ts").groupBy(*keys).agg(F.min("seq").alias("seq")).select(*keys, "seq")
