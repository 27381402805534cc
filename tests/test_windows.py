"""Pane-based sliding windows equal a direct count of every window."""

import random
from collections import Counter

from pyspark.sql import functions as F

from tidemark.operators.windows import expand_runs, sliding_count_runs, sliding_counts


def _brute(rows, size, slide):
    c = Counter()
    for k, ts in rows:
        e = (ts // slide + 1) * slide
        while e - size <= ts:
            c[(k, e)] += 1
            e += slide
    return c


def test_sliding_counts_and_runs(spark):
    rnd = random.Random(5)
    # Made-up keys and times; some exactly on window boundaries, one negative.
    rows = [(rnd.choice("xyz"), rnd.randint(0, 500)) for _ in range(300)] + [("x", 100), ("y", 0), ("z", -7)]
    df = spark.createDataFrame(rows, "k string, ts bigint")
    want = _brute(rows, 60, 5)
    got = {(r.k, r.window_end_s): r["count"] for r in sliding_counts(df, "ts", ["k"], 60, 5).collect()}
    assert got == dict(want)
    shared = sliding_counts(df, "ts", ["k"], 60, 5, tasks=3)
    assert {(r.k, r.window_end_s): r["count"] for r in shared.collect()} == dict(want)
    runs = sliding_count_runs(df, "ts", ["k"], 60, 5)
    expanded = {(r.k, r.window_end_s): r["count"] for r in expand_runs(runs, ["k"], 5).collect()}
    assert expanded == dict(want)
    # Runs are maximal: neighbours either touch with another count or leave a gap.
    rs = sorted((r.k, r.first_end_s, r.last_end_s, r["count"]) for r in runs.collect())
    for a, b in zip(rs, rs[1:]):
        if a[0] == b[0] and a[2] + 5 == b[1]:
            assert a[3] != b[3]
    part = {(r.k, r.window_end_s) for r in expand_runs(runs, ["k"], 5, "count", F.lit(100), F.lit(200)).collect()}
    assert part == {key for key in want if 100 < key[1] <= 200}


def test_empty_input(spark):
    df = spark.createDataFrame([], "k string, ts bigint")
    assert sliding_counts(df, "ts", ["k"], 3600, 300).count() == 0
