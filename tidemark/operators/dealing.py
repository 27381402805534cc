"""Deal rows out to as many tasks as their number asks for.

Adaptive execution joins shuffle partitions by their compressed size.  Tens
of millions of narrow rows can then meet in one task, whose sorts and hash
tables grow with the table.  A number of partitions derived from the number
of rows keeps every task's share the same, however large the table is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def tasks_for(table: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int:
    """How many tasks hold the rows of ``table``; counting a stored table reads no column."""
    return 1 + table.count() // rows_per_task


def deal(rows: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """Rows with equal ``keys`` in one of ``tasks`` tasks, where grouping by these keys and others needs no further
    shuffle.  ``None`` leaves the rows where they are, for small tables like a micro-batch."""
    return rows if tasks is None else rows.repartition(tasks, *keys)
