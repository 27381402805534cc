"""Hourly page views and unique visitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import journeys, sessions
from tidemark.operators import traffic as tf
from tidemark.sources.tables import read_table


def _behavior(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "user_behavior")


def page_views_hourly(spark: SparkSession, base_dir: str, kind: str | None = None) -> DataFrame:
    """Behaviour rows per hour; every behaviour unless ``kind`` is given."""
    return tf.page_views(_behavior(spark, base_dir), kind)


def unique_visitors_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct viewing users per hour."""
    return tf.unique_visitors(_behavior(spark, base_dir))


def unique_visitors_bitmap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visitors per hour as set bits of a one-hash 2^29-bit bitmap."""
    return tf.unique_visitors_bitmap(_behavior(spark, base_dir))


def unique_visitors_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct viewing users per hour (HyperLogLog++)."""
    return tf.unique_visitors_approx(_behavior(spark, base_dir))


def unique_visitors_running(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visitor count of the current hour after every view."""
    return tf.unique_visitors_running(_behavior(spark, base_dir))


def category_visitors_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views and exact distinct viewers per category and hour."""
    return tf.category_visitors(_behavior(spark, base_dir))


def user_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's visits, separated by 30 minutes without an action."""
    return sessions.user_sessions(_behavior(spark, base_dir))


def user_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many of the users who first came on a day are active again on each later day."""
    return journeys.retention(_behavior(spark, base_dir))
