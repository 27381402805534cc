"""Parse raw web-server access-log lines.

A line is split at every single space; consecutive spaces give empty
tokens and nothing is trimmed.  A line is readable when it has at least 7
tokens and token 3 is a real calendar time written exactly as
``dd/MM/yyyy:HH:mm:ss``, read as UTC (token 4, the zone, is not used).
Readable lines become (line_id, ip, user_id, ts, method, url); the others
go to a quarantine with a reason.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Layout of the time token.
TIME_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
TIME_PATTERN = "dd/MM/yyyy:HH:mm:ss xx"


class Parsed(NamedTuple):
    rows: DataFrame
    rejects: DataFrame


def _tokens(lines: DataFrame) -> DataFrame:
    parts = F.split(F.col("line"), " ", -1)
    tok3 = F.try_element_at(parts, F.lit(4))
    ts = F.when(F.size(parts) >= 7,
                F.when(tok3.rlike(TIME_SHAPE),
                       F.try_to_timestamp(F.concat(tok3, F.lit(" +0000")), F.lit(TIME_PATTERN))))
    reason = (F.when(F.col("line").isNull(), F.lit("empty line"))
              .when(F.size(parts) < 7, F.lit("fewer than 7 tokens"))
              .when(ts.isNull(), F.lit("unreadable time")))
    return lines.select("line_id", "line", parts.alias("parts"), ts.alias("ts"), reason.alias("reason"))


def parse_access_log(lines: DataFrame, reject_bad: bool = False, tokens: dict[str, int] | None = None) -> Parsed:
    """Split ``lines`` (line_id, line) into typed requests and a quarantine.

    ``tokens`` names further columns and the tokens they hold, counted from
    0; they are null where a line is shorter.
    With ``reject_bad`` the job fails on the first unreadable line instead.
    """
    t = _tokens(lines)
    if reject_bad:
        t = t.withColumn("reason", F.when(F.col("reason").isNotNull(), F.raise_error(
            F.concat(F.lit("unreadable access-log line "), F.col("line_id").cast("string"), F.lit(": "),
                     F.col("reason")))))
    p = F.col("parts")
    rows = t.where(F.col("reason").isNull()).select(
        "line_id",
        F.try_element_at(p, F.lit(1)).alias("ip"),
        F.try_element_at(p, F.lit(2)).alias("user_id"),
        "ts",
        F.try_element_at(p, F.lit(6)).alias("method"),
        F.try_element_at(p, F.lit(7)).alias("url"),
        *[F.try_element_at(p, F.lit(i + 1)).alias(name) for name, i in (tokens or {}).items()])
    rejects = t.where(F.col("reason").isNotNull()).select("line_id", "line", "reason")
    return Parsed(rows, rejects)
