"""Find the vectors with the largest inner product to a set of queries, exactly, block against block."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 4096
NEAREST = 20
_FOUND = "array<struct<query_id: long, query_row: long, vec_id: long, score: double>>"


def usable(vector: Column) -> Column:
    """Vectors that have a direction: not null or zero, and all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(block: pa.Array, width: int) -> np.ndarray:
    return np.asarray(block.field("v").flatten(), np.float64).reshape(-1, width)


def _search(k: int):
    def search(queries: pa.Array, candidates: pa.Array) -> pa.Array:
        out = []
        for q, c in zip(queries, candidates):
            q, c = q.values, c.values
            width = len(q[0]["v"])
            a, b = _matrix(q, width), _matrix(c, width)
            of, row, ids = (np.asarray(x) for x in (q.field("id"), q.field("row"), c.field("id")))
            rough = a @ b.T
            rough[of[:, None] == ids[None, :]] = -np.inf
            least = np.partition(rough, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(of), -np.inf)
            found = []
            for i, low in enumerate(least):
                # The product's last bits depend on the place in the matrix; sums of their own make equal vectors tie.
                near = np.flatnonzero((rough[i] >= low - 1e-9 * (1 + abs(low))) & (rough[i] > -np.inf)) if np.isfinite(low) else np.flatnonzero(rough[i] > -np.inf)
                score = (b[near] * a[i]).sum(1)
                best = np.lexsort((ids[near], -score))[:k]
                found += [{"query_id": int(of[i]), "query_row": int(row[i]), "vec_id": int(ids[near[j]]), "score": float(score[j])} for j in best]
            out.append(found)
        return pa.array(out, pa.list_(pa.struct([("query_id", pa.int64()), ("query_row", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])))

    return search


def nearest(vectors: DataFrame, queries: Column, k: int = NEAREST) -> DataFrame:
    """query_id, rank, vec_id and score: the ``k`` nearest of all other rows for the rows where ``queries`` holds.

    ``vectors`` has vec_id and embedding.  Ties go to the smaller vec_id; unusable vectors and null ids take no part,
    only vectors of one length are compared, and a repeated query is answered once.
    """
    rows = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    blocks = 1 + rows.count() // BLOCK_ROWS
    row = F.xxhash64("vec_id", "embedding")
    item = F.struct(F.col("vec_id").cast("long").alias("id"), row.alias("row"), F.col("embedding").alias("v"))
    part = rows.select(F.size("embedding").alias("width"), F.pmod(F.hash("vec_id", F.monotonically_increasing_id()), F.lit(blocks)).alias("block"), item.alias("item"))
    candidates = part.groupBy("width", "block").agg(F.collect_list("item").alias("candidates"))
    asked = rows.where(queries).dropDuplicates(["vec_id", "embedding"]).select(F.size("embedding").alias("width"), F.pmod(row, F.lit(blocks)).alias("of"), item.alias("item"))
    asked = asked.groupBy("width", F.floor(F.col("of") / 8).alias("of")).agg(F.collect_list("item").alias("queries"))
    # The queries look small enough to broadcast, but there is a copy of them for every block.
    pairs = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(candidates.hint("merge"), ["width", "block"])
    found = pairs.select(F.inline(F.arrow_udf(_search(k), _FOUND)("queries", "candidates")))
    order = Window.partitionBy("query_id", "query_row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
