"""Click cap, warnings and province counts on built floods."""

from collections import Counter

from tidemark.operators.ads import blacklist_warnings, capped_clicks, flood_pairs_daily, province_counts

SCHEMA = "user_id bigint, ad_id bigint, province string, city string, ts bigint, seq bigint"
DAY_START = 1732896000  # 2024-11-30 00:00 at UTC+8


def _flood(n, user=7, ad=9, start=DAY_START, step=10, seq0=0):
    # Made-up clicks for the test.
    return [(user, ad, "beijing", "beijing", start + i * step, seq0 + i) for i in range(n)]


def test_exactly_cap_and_one_over(spark):
    rows = _flood(100) + _flood(101, user=8, seq0=1000)
    df = spark.createDataFrame(rows, SCHEMA)
    assert capped_clicks(df).count() == 200
    w = blacklist_warnings(df).collect()
    assert len(w) == 1 and w[0].user_id == 8 and w[0].seq == 1100 and w[0].msg == "8 click 9 over 100 times"


def test_day_resets_at_16_utc(spark):
    # 150 clicks just before 16:00 UTC and 150 just after: two local days.
    rows = _flood(150, start=DAY_START - 1500, step=10) + _flood(150, start=DAY_START, step=1, seq0=500)
    df = spark.createDataFrame(rows, SCHEMA)
    assert capped_clicks(df).count() == 200
    f = sorted((r.day.isoformat(), r.clicks, r.dropped) for r in flood_pairs_daily(df).collect())
    assert f == [("2024-11-29", 150, 50), ("2024-11-30", 150, 50)]


def test_order_is_ts_then_seq(spark):
    # Arrival order differs from time order: the 101st click by time is the one warned about.
    rows = [(1, 2, "p", "c", DAY_START + 200 - i, i) for i in range(101)]
    df = spark.createDataFrame(rows, SCHEMA)
    w = blacklist_warnings(df).collect()
    assert w[0].ts == DAY_START + 200 and w[0].seq == 0


def test_province_counts_brute_force(spark):
    rows = [(1, 1, p, "c", DAY_START + t, i) for i, (p, t) in enumerate(
        [("beijing", 0), ("beijing", 4), ("beijing ", 7), ("Beijing", 86399), ("hebei", 100000)])]
    df = spark.createDataFrame(rows, SCHEMA)
    want = Counter()
    for _, _, p, _, ts, _ in rows:
        e = (ts // 5 + 1) * 5
        while e - 86400 <= ts:
            want[(p, e)] += 1
            e += 5
    got = {(r.province, int(r.window_end.timestamp())): r.clicks for r in province_counts(df).collect()}
    assert got == dict(want)
    assert sum(got.values()) == 5 * 17280
