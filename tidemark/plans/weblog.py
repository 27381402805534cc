"""Web-server access-log jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import weblog as wl
from tidemark.operators.dealing import ROWS_PER_TASK, tasks_for
from tidemark.sources.access_log import Parsed, parse_access_log
from tidemark.sources.tables import read_table


def parsed_access_log(spark: SparkSession, base_dir: str, reject_bad: bool = False) -> Parsed:
    """Typed requests and the quarantine of unreadable lines."""
    return parse_access_log(read_table(spark, base_dir, "access_log"), reject_bad)


def access_log_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readable access-log lines as typed requests."""
    return parsed_access_log(spark, base_dir).rows


def _url_views(spark: SparkSession, base_dir: str) -> DataFrame:
    # A request counts in up to 60 windows, so fewer of them fill a task.
    tasks = tasks_for(read_table(spark, base_dir, "access_log"), ROWS_PER_TASK // 5)
    return wl.url_views_sliding(parsed_access_log(spark, base_dir).rows, tasks=tasks)


def url_views_sliding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per URL in every ten-minute window sliding by ten seconds."""
    return _url_views(spark, base_dir)


def hot_urls_top5(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 5 URLs per ten-minute window sliding by ten seconds."""
    return wl.hot_urls(_url_views(spark, base_dir))


def hot_urls_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Printable top-5 URL board per window."""
    return wl.url_leaderboard(wl.hot_urls(_url_views(spark, base_dir)))


def url_request_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each URL's requests per sliding window as one text value."""
    return wl.url_request_lists(parsed_access_log(spark, base_dir).rows)


def url_unique_ips_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests and distinct client addresses per URL and hour."""
    return wl.url_unique_ips(parsed_access_log(spark, base_dir).rows)
