"""Login-risk jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import local_day
from tidemark.operators import ads, logins
from tidemark.sources.tables import read_table


def _logins(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "login_log")


def login_fail_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two or more failures within two seconds of a first one, no success between."""
    return logins.user_fail_bursts(_logins(spark, base_dir))


def login_fail_bursts_by_ip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failure bursts per client address."""
    return logins.ip_fail_bursts(_logins(spark, base_dir))


def login_fail_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two adjacent failed logins less than two seconds apart."""
    return logins.consecutive_fails(_logins(spark, base_dir), steps=2)


def login_fail_triples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three adjacent failed logins spanning less than two seconds."""
    return logins.consecutive_fails(_logins(spark, base_dir), steps=3)


def user_risk_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Login bursts and ad-flood warnings per user and UTC+8 day."""
    bursts = logins.user_fail_bursts(_logins(spark, base_dir))
    b = (bursts.groupBy("user_id", local_day("first_ts").alias("day"))
         .agg(F.count(F.lit(1)).alias("login_bursts"), F.sum("fails").cast("long").alias("failed_logins")))
    w = (ads.blacklist_warnings(read_table(spark, base_dir, "ad_click_log"))
         .groupBy("user_id", "day").agg(F.count(F.lit(1)).alias("ad_floods")))
    j = b.join(w, ["user_id", "day"], "full_outer")
    return j.select("user_id", "day",
                    F.coalesce("login_bursts", F.lit(0)).cast("long").alias("login_bursts"),
                    F.coalesce("failed_logins", F.lit(0)).cast("long").alias("failed_logins"),
                    F.coalesce("ad_floods", F.lit(0)).cast("long").alias("ad_floods"))


def login_attack_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts and addresses that repeated failed logins connect."""
    return logins.attack_groups(_logins(spark, base_dir))


def login_takeovers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts that someone got into from a new address after failed attempts there."""
    return logins.takeovers(_logins(spark, base_dir))
