"""Parse comma-separated lines read from a message topic.

Each layout lists its fields in order with a kind: ``long`` and ``int``
fields must be decimal integers (digits with an optional leading ``-`` and
nothing else) that fit the type; ``text`` fields are kept exactly as
received; the event time must lie in ``[2000-01-01, 2100-01-01)`` UTC as
epoch seconds.  A value is split at every comma and empty fields are kept,
so the field count is exact.  Lines that do not fit go to a quarantine with
their line_id, value and a reason; optionally the job fails instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_TEXT = r"^-?[0-9]+\z"
# Accepted event times, epoch seconds: 2000-01-01 inclusive to 2100-01-01 exclusive.
TS_MIN = 946684800
TS_MAX = 4102444800
TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

BEHAVIOR_LAYOUT = (("user_id", "long"), ("item_id", "long"), ("category_id", "int"), ("behavior", "text"),
                   ("ts", "long"))
AD_CLICK_LAYOUT = (("user_id", "long"), ("ad_id", "long"), ("province", "text"), ("city", "text"), ("ts", "long"))
LOGIN_LAYOUT = (("user_id", "long"), ("ip", "text"), ("status", "text"), ("ts", "long"))
ORDER_LAYOUT = (("order_id", "long"), ("event_type", "text"), ("tx_id", "text"), ("ts", "long"))

LAYOUTS = {
    "user_behavior": BEHAVIOR_LAYOUT,
    "ad_click": AD_CLICK_LAYOUT,
    "login": LOGIN_LAYOUT,
    "order": ORDER_LAYOUT,
}

_SQL_TYPE = {"long": "bigint", "int": "int"}


class Parsed(NamedTuple):
    rows: DataFrame
    rejects: DataFrame


def _typed(fields: Column, layout) -> tuple[list[Column], Column]:
    """Typed field columns and the reason a value does not fit (NULL if it does)."""
    cols = []
    reason = F.when(F.size(fields) != len(layout), F.lit(f"expected {len(layout)} fields"))
    for i, (name, kind) in enumerate(layout):
        raw = F.try_element_at(fields, F.lit(i + 1))
        if kind == "text":
            cols.append(raw.alias(name))
            continue
        typed = F.when(raw.rlike(INTEGER_TEXT), raw.try_cast(_SQL_TYPE[kind]))
        reason = reason.when(typed.isNull(), F.lit(f"{name} is not a {_SQL_TYPE[kind]}"))
        if name == "ts":
            reason = reason.when((typed < TS_MIN) | (typed >= TS_MAX), F.lit("ts out of range"))
        cols.append(typed.alias(name))
    return cols, reason


def invalid_reason(value: Column, layout) -> Column:
    """Why ``value`` does not fit ``layout`` (NULL when it fits)."""
    return _typed(F.split(value, ",", -1), layout)[1]


def rejection(topic: Column, value: Column) -> Column:
    """Why a message doesn't fit the layout of its topic (NULL when it fits)."""
    reason = F.lit("unknown topic")
    for name, layout in LAYOUTS.items():
        reason = F.when(topic == name, invalid_reason(value, layout)).otherwise(reason)
    return reason


def parse_lines(lines: DataFrame, layout, reject_bad: bool = False, keep: Sequence[str] = ()) -> Parsed:
    """Parse ``lines`` (line_id, value) of one topic with ``layout``; the rows also have the columns in ``keep``."""
    fields = F.split(F.col("value"), ",", -1)
    cols, reason = _typed(fields, layout)
    t = lines.select("line_id", "value", *keep, *cols, reason.alias("reason"))
    if reject_bad:
        t = t.withColumn("reason", F.when(F.col("reason").isNotNull(), F.raise_error(
            F.concat(F.lit("malformed line "), F.col("line_id").cast("string"), F.lit(": "), F.col("reason")))))
    names = [n for n, _ in layout]
    rows = t.where(F.col("reason").isNull()).select("line_id", *keep, *names)
    rejects = t.where(F.col("reason").isNotNull()).select("line_id", "value", "reason")
    return Parsed(rows, rejects)


def parse_topic(topic_lines: DataFrame, topic: str, reject_bad: bool = False, keep: Sequence[str] = ()) -> Parsed:
    """Parse the messages of one topic of the raw topic table."""
    return parse_lines(topic_lines.where(F.col("topic") == topic), LAYOUTS[topic], reject_bad, keep)


def to_line(*cols: str) -> Column:
    """Join columns with commas, numbers in plain decimal, NULL as an empty field."""
    return F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def repaired(value: Column) -> Column:
    """A line without a leading byte-order mark, a trailing carriage return
    and spaces around its fields, and with a time in milliseconds or as UTC text put into epoch seconds."""
    whole = F.regexp_replace(F.regexp_replace(value, "^\ufeff", ""), r"\r\z", "")
    fields = F.transform(F.split(whole, ",", -1), lambda x: F.trim(x))
    last = F.element_at(fields, -1)
    written = F.when(last.rlike(TIME_TEXT), F.unix_seconds(F.try_to_timestamp(F.concat(last, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss xx"))))
    ts = F.when(last.rlike(r"^[0-9]{13}\z"), F.left(last, F.lit(10))).otherwise(F.coalesce(written.cast("string"), last))
    return F.array_join(F.concat(F.slice(fields, F.lit(1), F.size(fields) - 1), F.array(ts)), ",")
