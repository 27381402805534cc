"""Data-quality reports over the event feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import event_time
from tidemark.operators.lateness import flag_late
from tidemark.sources.tables import read_table

# Out-of-order bounds of the streaming jobs, in seconds, per feed.
LATENESS_BOUNDS = {"user_behavior": 3, "ad_click_log": 3, "login_log": 3, "order_log": 0}


def late_rows(df: DataFrame, source: str, bound_s: int) -> DataFrame:
    flagged = flag_late(df.select("ts", "seq"), "ts", "seq", bound_s)
    return flagged.where("late").select(
        F.lit(source).alias("source"), "seq", event_time("ts").alias("event_ts"),
        (F.col("prev_max_ts") - F.col("ts")).cast("long").alias("lag_s"))


def late_rows_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows each feed's stream would drop as late under its out-of-order bound."""
    parts = [late_rows(read_table(spark, base_dir, name), name, bound) for name, bound in LATENESS_BOUNDS.items()]
    return reduce(DataFrame.unionByName, parts)
