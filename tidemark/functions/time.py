"""Event-time helpers.

Event times arrive as whole epoch seconds or milliseconds.  All helpers do
integer arithmetic on epoch values, so results never depend on the session
time zone.  Windows are epoch-aligned and hold times in ``[start, end)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
# UTC+8, the local zone of the shop's day counters.
LOCAL_OFFSET_S = 8 * 3600


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(seconds) -> Column:
    """Epoch seconds to a TIMESTAMP."""
    return F.timestamp_seconds(col(seconds))


def floor_div(value, divisor: int) -> Column:
    """Integer division rounding toward negative infinity."""
    return F.floor(col(value) / F.lit(divisor)).cast("long")


def tumbling_end(seconds, size_s: int) -> Column:
    """End (epoch seconds) of the epoch-aligned tumbling window holding ``seconds``."""
    return (floor_div(seconds, size_s) + 1) * size_s


def local_day(seconds, offset_s: int = LOCAL_OFFSET_S) -> Column:
    """Calendar date of an epoch-seconds time in a fixed-offset zone."""
    return F.date_from_unix_date(floor_div(col(seconds) + F.lit(offset_s), SECONDS_PER_DAY).cast("int"))


def local_day_start(seconds, offset_s: int = LOCAL_OFFSET_S) -> Column:
    """Epoch seconds at which the local day holding ``seconds`` begins."""
    return floor_div(col(seconds) + F.lit(offset_s), SECONDS_PER_DAY) * SECONDS_PER_DAY - F.lit(offset_s)


def utc_day(seconds) -> Column:
    return local_day(seconds, 0)


def utc_text(seconds) -> Column:
    """Epoch seconds as ``yyyy-MM-dd HH:mm:ss`` in UTC, without the session zone."""
    s = col(seconds)
    day = F.date_from_unix_date(floor_div(s, SECONDS_PER_DAY).cast("int"))
    sod = s - floor_div(s, SECONDS_PER_DAY) * SECONDS_PER_DAY
    return F.format_string("%s %02d:%02d:%02d", day.cast("string"),
                           (sod / 3600).cast("int"), ((sod % 3600) / 60).cast("int"), (sod % 60).cast("int"))
