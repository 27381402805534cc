"""Text outputs: leaderboards and alert messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Closing rule printed under every leaderboard.
RULE = "=" * 35


def leaderboard(header: Column, entries: Column, key_label: str, key_field: str,
                count_field: str = "views") -> Column:
    """Multi-line leaderboard text.

    ``entries`` is an array of structs ordered by rank, each with ``rank``,
    ``key_field`` and ``count_field``.  The first line is ``header``, then one
    line per rank as ``NO:<rank>\\t<key_label>:<key>\\t<views>:<count>``,
    then a rule of 35 ``=``.
    """
    lines = F.transform(entries, lambda e: F.format_string(
        f"NO:%d\t{key_label}:%s\tviews:%d", e["rank"], e[key_field].cast("string"), e[count_field]))
    return F.array_join(F.concat(F.array(header), lines, F.array(F.lit(RULE))), "\n")
