"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import materialize


def _fewer(links: DataFrame) -> DataFrame:
    """Links (a, b) that connect the same: every ``b`` keeps the least of its ``a``, which is linked with the others."""
    placed = links.select("a", "b", F.min("a").over(Window.partitionBy("b")).alias("least"))
    return placed.selectExpr("least as a", "b").union(placed.selectExpr("least as a", "a as b")).where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(id, root) for every end of the links (a, b): the smallest id that it is connected with.

    Each round takes the smallest root among the neighbours and then the root's own root, so chains shrink by half.
    """
    few = materialize(_fewer(links))
    both = materialize(few.union(few.select("b", "a")).distinct())
    roots = materialize(both.groupBy("a").agg(F.min("b").alias("b")).selectExpr("a as id", "least(a, b) as root"))
    while True:
        near = both.join(roots, F.col("b") == F.col("id")).groupBy("a").agg(F.min("root").alias("near"))
        nearer = roots.join(near, F.col("id") == F.col("a")).select("id", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        above = roots.select(F.col("id").alias("root"), F.col("root").alias("above"))
        jumped = materialize(nearer.join(above, "root").select("id", F.least("root", "above").alias("root"), "old"))
        roots = jumped.select("id", "root")
        if jumped.where("root <> old").isEmpty():
            return roots
