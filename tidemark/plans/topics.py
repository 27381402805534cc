"""Jobs over the raw message topic: parsing, arrival counts and replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.topics import arrival_counts, reject_reasons_hourly, repair_rejects
from tidemark.sources.kafka import publish_lines
from tidemark.sources.lines import Parsed, parse_topic, to_line
from tidemark.sources.tables import read_table


def parsed_topic(spark: SparkSession, base_dir: str, topic: str, reject_bad: bool = False) -> Parsed:
    return parse_topic(read_table(spark, base_dir, "topic_lines"), topic, reject_bad)


def behavior_lines_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid behaviour lines as typed rows."""
    return parsed_topic(spark, base_dir, "user_behavior").rows


def ad_click_lines_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid ad-click lines as typed rows."""
    return parsed_topic(spark, base_dir, "ad_click").rows


def login_lines_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid login lines as typed rows."""
    return parsed_topic(spark, base_dir, "login").rows


def order_lines_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid order-event lines as typed rows; an empty tx_id stays empty."""
    return parsed_topic(spark, base_dir, "order").rows


def topic_arrival_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages and malformed messages per topic and arrival minute."""
    return arrival_counts(read_table(spark, base_dir, "topic_lines"))


def topic_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """The behaviour log as comma-separated messages: seq and value."""
    b = read_table(spark, base_dir, "user_behavior")
    return b.select("seq", to_line("user_id", "item_id", "category_id", "behavior", "ts").alias("value"))


def publish_replay(spark: SparkSession, base_dir: str, servers: str, topic: str, partitions: int) -> None:
    """Write the messages of :func:`topic_replay` to a topic in ``seq`` order."""
    publish_lines(topic_replay(spark, base_dir), servers, topic, partitions)


def topic_reject_reasons_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Malformed messages per topic, reason and arrival hour."""
    return reject_reasons_hourly(read_table(spark, base_dir, "topic_lines"))


def topic_lines_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected topic lines, repaired where that is possible."""
    return repair_rejects(read_table(spark, base_dir, "topic_lines"))


def repaired_topic(spark: SparkSession, base_dir: str, topic: str) -> Parsed:
    """Typed rows of one topic's repaired lines; the rejects are those that stay in quarantine."""
    lines = topic_lines_repair(spark, base_dir)
    return parse_topic(lines.withColumn("value", F.coalesce("repaired", "value")), topic)
