"""Visits of shop users, and what they buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import local_day
from tidemark.operators.ranking import top_n
from tidemark.operators.scan import last_marked_before, with_previous

GAP_S = 1800
#: Items of a basket that one task pairs with all others.
BASKET_PART = 500


def user_sessions(behavior: DataFrame, gap_s: int = GAP_S) -> DataFrame:
    """Each user's actions, cut where more than ``gap_s`` seconds pass without one.

    What begins a session is found per (user, hour), so a user with very
    many actions is spread over tasks.
    """
    rows = with_previous(behavior.select("user_id", "item_id", "behavior", "ts", "seq"), ["user_id"], "ts", "seq", ["ts"], keep_bucket=True)
    begins = F.col("prev1_ts").isNull() | (F.col("ts") - F.col("prev1_ts") > gap_s)
    placed = last_marked_before(rows, ["user_id"], "ts", "seq", begins, "session")
    g = placed.groupBy("user_id", F.col("session.ts").alias("start_ts")).agg(
        F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("events"), F.count_distinct("item_id").alias("items"),
        F.count_if(F.col("behavior") == "pv").alias("views"), F.count_if(F.col("behavior") == "buy").alias("buys"))
    return g.select("user_id", "start_ts", "end_ts", "events", "items", "views", "buys")


def bought_together(behavior: DataFrame, n: int = 5) -> DataFrame:
    """For every item, the ``n`` others that most baskets hold with it.

    A basket is what one user buys on one UTC+8 day.  The items of a large
    basket are dealt into parts, and each part meets the whole basket in a task of its own.
    """
    basket = behavior.where(F.col("behavior") == "buy").select("user_id", local_day("ts").alias("day"), "item_id").distinct()
    parts = basket.groupBy("user_id", "day").agg(F.ceil(F.count(F.lit(1)) / BASKET_PART).cast("int").alias("parts")).where("parts > 0")
    sized = basket.join(parts, ["user_id", "day"])
    items = sized.select("user_id", "day", F.pmod(F.xxhash64("item_id"), "parts").cast("int").alias("part"), "item_id")
    others = sized.select("user_id", "day", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("item_id").alias("other_item_id"))
    pairs = items.join(others, ["user_id", "day", "part"]).where(F.col("item_id") != F.col("other_item_id"))
    counts = pairs.groupBy("item_id", "other_item_id").agg(F.count(F.lit(1)).alias("baskets"))
    ranked = top_n(counts, ["item_id"], [F.desc("baskets"), F.asc("other_item_id")], n)
    return ranked.select("item_id", F.col("rank").cast("int").alias("rank"), "other_item_id", "baskets")
