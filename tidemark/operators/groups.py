"""Groups of things that links connect, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import write_and_read


def linked_groups(links: DataFrame, member: str, via: str) -> DataFrame:
    """(``member``, ``group_id``) for every member of ``links`` (member, via):
    the smallest member that a chain of links leads to.

    Each round takes the smallest group met through any ``via``, and then
    that group's own group, so the rounds grow with the logarithm of the
    longest chain.  Only minima per key are shuffled, combined in each task
    first, so neither a large group nor an address with many users ends up in one.
    """
    links = write_and_read(links.select(member, via).distinct())
    groups = write_and_read(links.select(member, F.col(member).alias("group_id")).distinct())
    while True:
        met = links.join(groups, member).groupBy(via).agg(F.min("group_id").alias("met"))
        nearest = links.join(met, via).groupBy(member).agg(F.min("met").alias("met"))
        further = groups.where(F.col("group_id") < F.col(member)).select(F.col(member).alias("met"), F.col("group_id").alias("further"))
        moved = groups.join(nearest, member).join(further, "met", "left")
        moved = write_and_read(moved.select(member, F.coalesce("further", "met").alias("group_id"), F.col("group_id").alias("before")))
        groups = moved.drop("before")
        if moved.where(F.col("group_id") < F.col("before")).isEmpty():
            return groups
