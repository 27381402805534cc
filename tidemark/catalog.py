"""Every named job of the library, by name, for the command-line runner."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import ads, alerts, logins, market, orders, quality, topics, traffic, trending, weblog
from tidemark.streaming import jobs as streams

_MODULES = (trending, traffic, weblog, ads, logins, orders, market, topics, quality, alerts)
_HELPERS = {"parsed_access_log", "parsed_topic", "late_rows", "publish_replay", "publish_alerts", "repaired_topic"}
_STREAMS = (
    "hot_items_stream", "hot_items_topic_stream", "page_views_stream", "unique_visitors_stream_upsert",
    "url_views_stream", "ad_clicks_capped_stream", "ad_province_stream", "login_fail_bursts_stream",
    "login_fail_bursts_by_ip_stream", "login_fail_pairs_stream", "order_timeouts_stream", "order_outcomes_stream",
    "market_channel_stream_updates", "topic_ingest_landing", "hot_items_changelog",
)


def _topic_rejects(topic: str) -> Callable[[SparkSession, str], DataFrame]:
    return lambda spark, base_dir: topics.parsed_topic(spark, base_dir, topic).rejects


def side_outputs() -> dict[str, dict[str, Callable[[SparkSession, str], DataFrame]]]:
    """Job name to its side outputs by name: what the main table leaves out but someone must see."""
    warnings = {"warnings": ads.ad_blacklist_warnings}
    return {
        "ad_clicks_capped": warnings,
        "ad_province_counts": warnings,
        "ad_province_runs": warnings,
        "order_pay_outcomes": {"timeouts": lambda spark, base_dir: orders.order_pay_outcomes(spark, base_dir).where("result = 'timeout'")},
        "access_log_parse": {"rejects": lambda spark, base_dir: weblog.parsed_access_log(spark, base_dir).rejects},
        "behavior_lines_parse": {"rejects": _topic_rejects("user_behavior")},
        "ad_click_lines_parse": {"rejects": _topic_rejects("ad_click")},
        "login_lines_parse": {"rejects": _topic_rejects("login")},
        "order_lines_parse": {"rejects": _topic_rejects("order")},
    }


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Job name to ``job(spark, base_dir)``."""
    out: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for mod in _MODULES:
        for name, fn in vars(mod).items():
            if callable(fn) and getattr(fn, "__module__", "") == mod.__name__ and not name.startswith("_") \
                    and name not in _HELPERS:
                out[name] = fn
    for name in _STREAMS:
        out[name] = getattr(streams, name)
    return out
