"""Order-payment jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import orders as od
from tidemark.sources.tables import read_table


def _orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "order_log")


def order_unpaid_timeouts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Creates not followed by a pay within 15 minutes."""
    return od.unpaid_timeouts(_orders(spark, base_dir))


def order_pay_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Success or time-out for every create row."""
    return od.pay_outcomes(_orders(spark, base_dir))


def order_unpaid_either_side(spark: SparkSession, base_dir: str) -> DataFrame:
    """Creates without a pay within 15 minutes before or after."""
    return od.unpaid_either_side(_orders(spark, base_dir))


def order_pending_as_of(spark: SparkSession, base_dir: str, as_of: int | None = None) -> DataFrame:
    """Paid, timed-out or pending state of every create seen by ``as_of``
    (epoch seconds; by default the latest event time in the log)."""
    return od.pending_as_of(_orders(spark, base_dir), as_of)


def order_receipt_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments matched to provider receipts by transaction id."""
    return od.receipt_reconcile(_orders(spark, base_dir), read_table(spark, base_dir, "pay_receipts"))


def order_timeout_rate_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paid and timed-out creates per hour of creation."""
    return od.timeout_rate_hourly(_orders(spark, base_dir))


def order_pay_delay_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate pay-delay quantiles per UTC day."""
    return od.pay_delay_quantiles(_orders(spark, base_dir))


def order_receipt_lag_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pay-to-receipt delay per pay channel and day."""
    return od.receipt_lag_daily(_orders(spark, base_dir), read_table(spark, base_dir, "pay_receipts"))
