"""Ad-click monitoring jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import ads, journeys
from tidemark.sources.tables import read_table


def _clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ad_click_log")


def ad_clicks_capped(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks within the daily cap of 100 per user, ad and UTC+8 day."""
    return ads.capped_clicks(_clicks(spark, base_dir))


def ad_blacklist_warnings(spark: SparkSession, base_dir: str) -> DataFrame:
    """One warning per user, ad and day on the 101st click."""
    return ads.blacklist_warnings(_clicks(spark, base_dir))


def ad_flood_pairs_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily summary of pairs over the cap."""
    return ads.flood_pairs_daily(_clicks(spark, base_dir))


def ad_province_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Capped clicks per province in one-day windows sliding by five seconds."""
    return ads.province_counts(ads.capped_clicks(_clicks(spark, base_dir)))


def ad_province_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same counts as runs of consecutive windows with equal count."""
    return ads.province_runs(ads.capped_clicks(_clicks(spark, base_dir)))


def ad_click_city_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per ad and day whose city is empty or not usual for their province."""
    return ads.city_anomalies(read_table(spark, base_dir, "ad_click_log"), read_table(spark, base_dir, "province_cities"))


def ad_purchase_credit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks of every ad within the daily cap, and the shop purchases that followed them."""
    return journeys.purchase_credit(ads.capped_clicks(_clicks(spark, base_dir)), read_table(spark, base_dir, "user_behavior"))
