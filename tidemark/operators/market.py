"""App-marketing counts per behaviour and channel over UTC days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import event_time, floor_div
from tidemark.operators.scan import last_marked_before, running_sum

DAY_MS = 86_400_000
UNINSTALL = "uninstall"


def kept_events(market: DataFrame, drop_behavior: str | None = UNINSTALL) -> DataFrame:
    """Rows with a behaviour and a channel, minus one behaviour (exact text)."""
    rows = market.where(F.col("behavior").isNotNull() & F.col("channel").isNotNull())
    return rows if drop_behavior is None else rows.where(F.col("behavior") != drop_behavior)


def _day(ms_col: str = "ts_ms"):
    return floor_div(ms_col, DAY_MS)


def channel_daily(market: DataFrame) -> DataFrame:
    """Daily totals per behaviour and channel, without uninstalls."""
    g = kept_events(market).groupBy(_day().alias("d"), "behavior", "channel").agg(F.count(F.lit(1)).alias("count"))
    return g.select(event_time(F.col("d") * 86400).alias("window_start"),
                    event_time((F.col("d") + 1) * 86400).alias("window_end"), "behavior", "channel", "count")


def channel_running(market: DataFrame) -> DataFrame:
    """For every kept row in arrival order, the running count of its day,
    behaviour and channel.  Computed with the bucketed scan: a handful of
    (day, behaviour, channel) keys hold all rows, so a plain window
    partitioned by them would run in a handful of tasks."""
    k = kept_events(market).select("seq", _day().alias("d"), "behavior", "channel")
    counted = running_sum(k, F.lit(1), "seq", "count", partition_cols=["d", "behavior", "channel"])
    return counted.select("seq", event_time(F.col("d") * 86400).alias("window_start"),
                          event_time((F.col("d") + 1) * 86400).alias("window_end"), "behavior", "channel", "count")


def channel_share_daily(market: DataFrame) -> DataFrame:
    """Each channel's share of a day's events per behaviour (uninstalls kept)."""
    g = (kept_events(market, None).groupBy(_day().alias("d"), "behavior", "channel")
         .agg(F.count(F.lit(1)).alias("events")))
    total = F.sum("events").over(Window.partitionBy("d", "behavior"))
    return g.select(F.date_from_unix_date(F.col("d").cast("int")).alias("day"), "behavior", "channel", "events",
                    (F.col("events") / total).cast("double").alias("share"))


def users_daily_approx(market: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users per UTC day and channel (HyperLogLog++)."""
    rows = market.where(F.col("channel").isNotNull())
    g = rows.groupBy(_day().alias("d"), "channel").agg(F.approx_count_distinct("user_id", rsd).alias("users_est"))
    return g.select(F.date_from_unix_date(F.col("d").cast("int")).alias("day"), "channel", "users_est")


def install_attribution(market: DataFrame) -> DataFrame:
    """Each install (distinct user and time) with the user's latest view or
    download before it.  At equal times installs come first, so that only
    earlier contacts count."""
    contact = F.col("behavior").isin("view", "download") & F.col("channel").isNotNull()
    events = market.where(contact).select("user_id", "ts_ms", "seq", "channel", F.lit(True).alias("is_contact")).unionByName(
        market.where(F.col("behavior") == "install").select("user_id", "ts_ms").distinct().select(
            "user_id", "ts_ms", F.lit(-(1 << 62)).alias("seq"), F.lit(None).cast("string").alias("channel"), F.lit(False).alias("is_contact")))
    found = last_marked_before(events, ["user_id"], "ts_ms", "seq", F.col("is_contact"), "contact", 3_600_000, F.col("channel"))
    return found.where(~F.col("is_contact")).select(
        "user_id", F.col("ts_ms").alias("install_ts_ms"), F.col("contact.ts").alias("contact_ts_ms"), F.col("contact.value").alias("channel"))
