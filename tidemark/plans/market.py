"""App-marketing jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import market as mk
from tidemark.sources.tables import read_table


def _market(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "market_log")


def market_channel_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily totals per behaviour and channel, without uninstalls."""
    return mk.channel_daily(_market(spark, base_dir))


def market_channel_running(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running daily count per behaviour and channel after every event."""
    return mk.channel_running(_market(spark, base_dir))


def market_channel_share_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each channel's share of a day's events per behaviour."""
    return mk.channel_share_daily(_market(spark, base_dir))


def market_users_daily_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct app users per channel and day."""
    return mk.users_daily_approx(_market(spark, base_dir))


def install_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """The marketing channel that each app install is credited to."""
    return mk.install_attribution(_market(spark, base_dir))
