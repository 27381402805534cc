"""The bucketed scans equal plain window functions, also when a key spans
many buckets."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators.scan import prefix_max_before, rank_within, running_sum


def _rows(n=400, seed=3):
    rnd = random.Random(seed)
    # Made-up rows for the test: one hot key holds most rows.
    return [(rnd.choice(["hot", "hot", "hot", "a", "b"]), i * 3 + rnd.randint(0, 2), rnd.randint(0, 1000))
            for i in range(n)]


def test_prefix_max_before(spark):
    df = spark.createDataFrame(_rows(), "k string, o bigint, v bigint")
    got = prefix_max_before(df, "v", "o", "pm", rows_per_bucket=7).select("o", "pm")
    want = df.select("o", F.max("v").over(Window.orderBy("o").rowsBetween(Window.unboundedPreceding, -1)).alias("pm"))
    assert sorted(got.collect()) == sorted(want.collect())
    keyed = prefix_max_before(df, "v", "o", "pm", partition_cols=["k"], rows_per_bucket=5).select("k", "o", "pm")
    wk = df.select("k", "o", F.max("v").over(Window.partitionBy("k").orderBy("o")
                                             .rowsBetween(Window.unboundedPreceding, -1)).alias("pm"))
    assert sorted(keyed.collect()) == sorted(wk.collect())


def test_running_sum(spark):
    df = spark.createDataFrame(_rows(), "k string, o bigint, v bigint")
    got = running_sum(df, F.col("v"), "o", "s", partition_cols=["k"], rows_per_bucket=9).select("k", "o", "s")
    want = df.select("k", "o", F.sum("v").over(Window.partitionBy("k").orderBy("o")
                                               .rangeBetween(Window.unboundedPreceding, 0)).alias("s"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_rank_within(spark):
    df = spark.createDataFrame(_rows(), "k string, o bigint, v bigint")
    got = rank_within(df, ["k"], "v", "o", "r", bucket_s=37).select("k", "o", "r")
    want = df.select("k", "o", F.row_number().over(Window.partitionBy("k").orderBy("v", "o")).alias("r"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_with_previous_and_last_marked(spark):
    from tidemark.operators.scan import last_marked_before, with_previous

    rows = [(k, ts, o, ts % 3 == 0) for k, o, ts in ((r[0], r[1], r[2]) for r in _rows(300))]
    df = spark.createDataFrame(rows, "k string, ts bigint, o bigint, flag boolean")
    got = with_previous(df, ["k"], "ts", "o", ["o", "flag"], n=2, bucket_s=50)
    w = Window.partitionBy("k").orderBy("ts", "o")
    want = df.select("k", "o", F.lag("o", 1).over(w).alias("p1"), F.lag("o", 2).over(w).alias("p2"),
                     F.lag("flag", 2).over(w).alias("f2"))
    assert sorted(got.select("k", "o", "prev1_o", "prev2_o", "prev2_flag").collect()) == sorted(want.collect())
    marked = last_marked_before(df, ["k"], "ts", "o", F.col("flag"), "last", bucket_s=50)
    brute = df.select("k", "o", F.max(F.when(F.col("flag"), F.struct(F.col("ts").alias("ts"), F.col("o").alias("tie"))))
                      .over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("last"))
    assert sorted(marked.select("k", "o", "last").collect()) == sorted(brute.collect())
