"""The site's daily report over all feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import floor_div, local_day
from tidemark.operators import ads
from tidemark.plans import logins, market, orders, weblog
from tidemark.sources.tables import read_table

FIGURES = ["page_views", "visitors", "requests", "installs", "ad_clicks", "ad_floods", "login_bursts", "orders", "unpaid", "missing_receipts"]


def _daily(rows: DataFrame, seconds: Column, **figures: Column) -> DataFrame:
    return rows.groupBy(local_day(seconds).alias("day")).agg(*[figure.alias(name) for name, figure in figures.items()])


def site_daily_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One line per UTC+8 day: traffic, installs, ad clicks and floods, login attacks, unpaid orders and missing receipts.

    Every feed is summed up per day on its own, so only a few rows per day meet.
    """
    rows = F.count(F.lit(1))
    creates = read_table(spark, base_dir, "order_log").where("event_type = 'create'").select("order_id", "ts").distinct()
    clicks = ads.ranked_clicks(read_table(spark, base_dir, "ad_click_log")).where(F.col("click_no") <= ads.CAP + 1)
    parts = [
        _daily(read_table(spark, base_dir, "user_behavior"), F.col("ts"), page_views=rows,
               visitors=F.count_distinct(F.when(F.col("behavior") == "pv", F.col("user_id")))),
        _daily(weblog.access_log_parse(spark, base_dir), F.unix_seconds("ts"), requests=rows),
        _daily(market.install_attribution(spark, base_dir), floor_div("install_ts_ms", 1000), installs=rows),
        _daily(clicks, F.col("ts"), ad_clicks=F.count_if(F.col("click_no") <= ads.CAP), ad_floods=F.count_if(F.col("click_no") > ads.CAP)),
        _daily(logins.login_fail_bursts(spark, base_dir), F.col("first_ts"), login_bursts=rows),
        _daily(creates, F.col("ts"), orders=rows),
        _daily(orders.order_unpaid_timeouts(spark, base_dir), F.col("create_ts"), unpaid=rows),
        _daily(orders.order_receipt_reconcile(spark, base_dir).where("status = 'pay_only'"), F.col("pay_ts"), missing_receipts=rows),
    ]
    days = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return days.groupBy("day").agg(*[F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name) for name in FIGURES])
