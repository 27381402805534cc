"""Ad-click monitoring: a daily click cap per user and ad, flood warnings,
and clicks per province over one-day windows sliding by five seconds.

Days are local calendar days (UTC+8 by default), so the counters reset at
16:00 UTC.  Clicks of one user, ad and day are taken in (ts, seq) order.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import LOCAL_OFFSET_S, event_time, local_day
from tidemark.operators.windows import expand_runs, sliding_count_runs

CAP = 100
DAY = 86400
FIVE_SECONDS = 5
PAIR = ["user_id", "ad_id", "day"]


def ranked_clicks(clicks: DataFrame, offset_s: int = LOCAL_OFFSET_S) -> DataFrame:
    """Clicks with their local ``day`` and 1-based ``click_no`` within
    (user, ad, day) in (ts, seq) order.  Callers keep small positions only,
    so Spark limits every pair before the shuffle and a flood stays small."""
    with_day = clicks.withColumn("day", local_day("ts", offset_s))
    return with_day.withColumn("click_no", F.row_number().over(Window.partitionBy(*PAIR).orderBy("ts", "seq")))


def capped_clicks(clicks: DataFrame, cap: int = CAP, offset_s: int = LOCAL_OFFSET_S) -> DataFrame:
    """Clicks that pass the daily cap, columns unchanged."""
    cols = clicks.columns
    return ranked_clicks(clicks, offset_s).where(F.col("click_no") <= cap).select(*cols)


def blacklist_warnings(clicks: DataFrame, cap: int = CAP, offset_s: int = LOCAL_OFFSET_S) -> DataFrame:
    """One warning per user, ad and day on the click after the cap."""
    return split_capped(clicks, cap, offset_s)[1]


def split_capped(clicks: DataFrame, cap: int = CAP, offset_s: int = LOCAL_OFFSET_S):
    """Kept clicks and warnings (main and side output)."""
    over = ranked_clicks(clicks, offset_s).where(F.col("click_no") == cap + 1)
    return capped_clicks(clicks, cap, offset_s), over.select(
        "user_id", "ad_id", "day", "seq", "ts",
        F.concat(F.col("user_id").cast("string"), F.lit(" click "), F.col("ad_id").cast("string"),
                 F.lit(f" over {cap} times")).alias("msg"))


def flood_pairs_daily(clicks: DataFrame, cap: int = CAP, offset_s: int = LOCAL_OFFSET_S) -> DataFrame:
    """Pairs over the cap per day with clicks, dropped clicks, first and last
    time and distinct provinces.  Plain grouped aggregates, combined
    map-side, so a flood is summarised without ordering its clicks."""
    g = (clicks.groupBy("user_id", "ad_id", local_day("ts", offset_s).alias("day"))
         .agg(F.count(F.lit(1)).alias("clicks"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
              F.count_distinct("province").alias("provinces")))
    return g.where(F.col("clicks") > cap).select(
        "user_id", "ad_id", "day", "clicks", (F.col("clicks") - cap).alias("dropped"), "first_ts", "last_ts",
        "provinces")


def province_runs(kept: DataFrame, size_s: int = DAY, slide_s: int = FIVE_SECONDS) -> DataFrame:
    """Sliding province counts as runs of consecutive windows with equal count."""
    runs = sliding_count_runs(kept.select("province", "ts"), "ts", ["province"], size_s, slide_s, "clicks")
    return runs.select(
        "province",
        event_time("first_end_s").alias("first_window_end"),
        event_time("last_end_s").alias("last_window_end"),
        F.col("windows").cast("long").alias("windows"),
        "clicks")


def province_counts(kept: DataFrame, size_s: int = DAY, slide_s: int = FIVE_SECONDS,
                    lo_s=None, hi_s=None) -> DataFrame:
    """Clicks per exact province text in every window holding one, expanded
    from the runs (optionally only window ends in ``(lo_s, hi_s]``)."""
    runs = sliding_count_runs(kept.select("province", "ts"), "ts", ["province"], size_s, slide_s, "clicks")
    rows = expand_runs(runs, ["province"], slide_s, "clicks", lo_s, hi_s)
    return rows.select(event_time("window_end_s").alias("window_end"), "province", "clicks")


def _place(name: str) -> Column:
    """A place's name without outer spaces, A-Z in lower case."""
    return F.translate(F.trim(name), string.ascii_uppercase, string.ascii_lowercase)


def city_anomalies(clicks: DataFrame, province_cities: DataFrame, offset_s: int = LOCAL_OFFSET_S) -> DataFrame:
    """Per ad and local day, clicks without a city and clicks from a city that
    isn't listed for their province.  Clicks are counted per place before the
    list is looked up, so a popular city is one row per ad and day."""
    places = clicks.groupBy("ad_id", local_day("ts", offset_s).alias("day"), _place("province").alias("province"), _place("city").alias("city")).agg(
        F.count(F.lit(1)).alias("n"))
    listed = province_cities.select(_place("province").alias("province"), _place("city").alias("city"), F.lit(True).alias("usual")).distinct()
    no_city = F.coalesce(F.col("city") == "", F.lit(True))
    g = places.join(listed, ["province", "city"], "left").groupBy("ad_id", "day").agg(
        F.sum("n").alias("clicks"), F.sum(F.when(no_city, F.col("n")).otherwise(0)).alias("no_city"),
        F.sum(F.when(~no_city & F.col("usual").isNull(), F.col("n")).otherwise(0)).alias("unusual_city"))
    return g.where("no_city + unusual_city > 0")
