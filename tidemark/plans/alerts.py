"""One feed of all warnings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import ads, logins, orders
from tidemark.operators.numbering import number_rows
from tidemark.sources.kafka import publish_lines
from tidemark.sources.lines import to_line
from tidemark.sources.tables import read_table


def alert_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ad floods, login bursts and unpaid orders as numbered messages, in the order of their times."""
    none = F.lit(None).cast("long")
    floods = ads.blacklist_warnings(read_table(spark, base_dir, "ad_click_log")).select(
        F.lit("ad_flood").alias("kind"), F.col("user_id").alias("subject_id"), "ad_id", F.col("ts").alias("alert_ts"))
    bursts = logins.user_fail_bursts(read_table(spark, base_dir, "login_log")).select(
        F.lit("login_burst"), "user_id", none, F.col("first_ts") + logins.HORIZON_S)
    unpaid = orders.unpaid_timeouts(read_table(spark, base_dir, "order_log")).select(
        F.lit("order_timeout"), "order_id", none, F.col("create_ts") + orders.TIMEOUT_S)
    feed = number_rows(floods.union(bursts).union(unpaid), ["alert_ts", "kind", "subject_id", "ad_id"])
    return feed.select("position", "kind", "subject_id", "ad_id", "alert_ts", to_line("kind", "subject_id", "ad_id", "alert_ts").alias("value"))


def publish_alerts(spark: SparkSession, base_dir: str, servers: str, topic: str, partitions: int) -> None:
    """Write the messages of :func:`alert_feed` to a topic in ``position`` order."""
    publish_lines(alert_feed(spark, base_dir), servers, topic, partitions, order_col="position")
