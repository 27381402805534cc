"""Login detectors against a sequential model, on built rows with odd values."""

import random

from tidemark.operators.logins import consecutive_fails, ip_fail_bursts, user_fail_bursts

SCHEMA = "user_id bigint, ip string, status string, ts bigint, seq bigint"


def model_bursts(rows, key=0, horizon=2, min_fails=2):
    """Sequential burst detector: one pass per key in (ts, seq) order."""
    out = []
    by = {}
    for r in rows:
        if r[2] in ("fail", "success"):
            by.setdefault(r[key], []).append(r)
    for k, evs in by.items():
        evs.sort(key=lambda r: (r[3], r[4]))
        burst = None
        for r in evs:
            if burst and r[3] > burst["t0"] + horizon:
                if burst["n"] >= min_fails:
                    out.append((k, burst["t0"], burst["last"], burst["n"], len(burst["users"])))
                burst = None
            if r[2] == "fail":
                if burst:
                    burst["n"] += 1
                    burst["last"] = r[3]
                    burst["users"].add(r[0])
                else:
                    burst = {"t0": r[3], "last": r[3], "n": 1, "users": {r[0]}}
            elif burst:
                burst = None
        if burst and burst["n"] >= min_fails:
            out.append((k, burst["t0"], burst["last"], burst["n"], len(burst["users"])))
    return sorted(out)


def random_logins(n=600, seed=11):
    rnd = random.Random(seed)
    rows, t = [], 1_700_000_000
    # Made-up logins for the test, with odd statuses, missing addresses and equal times.
    for seq in range(n):
        t += rnd.choice([0, 0, 1, 1, 2, 3, 5])
        status = rnd.choice(["fail", "fail", "fail", "success", "FAIL", "fail ", None])
        ip = rnd.choice(["10.0.0.1", "10.0.0.2", "", None])
        rows.append((rnd.randint(1, 4), ip, status, t - rnd.randint(0, 2), seq))
    return rows


def test_bursts_match_model(spark):
    rows = random_logins()
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r.user_id, r.first_ts, r.last_ts, r.fails) for r in user_fail_bursts(df).collect())
    assert got == [m[:4] for m in model_bursts(rows)]
    assert {r.msg for r in user_fail_bursts(df).collect()} <= {""}
    by_ip = sorted(tuple(r) for r in ip_fail_bursts(df).collect())
    kept = [r for r in rows if r[1] not in (None, "")]
    assert by_ip == model_bursts(kept, key=1)


def test_bundled_login_cases(spark):
    # Three quick failures of one user, and a user whose failures have successes between.
    rows = [(1035, "a", "fail", 1558430842, 1), (1035, "a", "fail", 1558430843, 2), (1035, "a", "fail", 1558430844, 3),
            (83419, "b", "fail", 1558430900, 4), (83419, "b", "success", 1558430901, 5),
            (83419, "b", "fail", 1558430902, 6), (83419, "b", "success", 1558430903, 7)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert [(r.user_id, r.first_ts, r.last_ts, r.fails) for r in user_fail_bursts(df).collect()] == [
        (1035, 1558430842, 1558430844, 3)]
    pairs = sorted((r.first_ts, r.last_ts) for r in consecutive_fails(df, 2).collect())
    assert pairs == [(1558430842, 1558430843), (1558430843, 1558430844)]
    assert consecutive_fails(df, 3).count() == 0
    assert consecutive_fails(df, 3, inclusive=True).count() == 1


def test_deadline_is_inclusive_and_bursts_chain(spark):
    rows = [(1, "a", "fail", 100, 1), (1, "a", "fail", 102, 2), (1, "a", "fail", 103, 3), (1, "a", "fail", 105, 4),
            (2, "a", "fail", 100, 5), (2, "a", "success", 102, 6), (2, "a", "fail", 102, 7)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r.user_id, r.first_ts, r.last_ts, r.fails) for r in user_fail_bursts(df).collect())
    assert got == [(1, 100, 102, 2), (1, 103, 105, 2)]


def test_pairs_match_model(spark):
    rows = random_logins(seed=4)
    df = spark.createDataFrame(rows, SCHEMA)
    want = []
    by = {}
    for r in rows:
        by.setdefault(r[0], []).append(r)
    for u, evs in by.items():
        evs.sort(key=lambda r: (r[3], r[4]))
        for a, b in zip(evs, evs[1:]):
            if a[2] == "fail" and b[2] == "fail" and b[3] - a[3] < 2:
                want.append((u, a[4], b[4]))
    got = sorted((r.user_id, r.first_seq, r.last_seq) for r in consecutive_fails(df, 2).collect())
    assert got == sorted(want)


def test_attack_of_days_without_a_pause(spark):
    # A made-up attack: a failure every second or two for three days, from changing users.
    rnd, t, rows = random.Random(5), 1_700_000_000, []
    while t < 1_700_000_000 + 3 * 86400:
        rows.append((rnd.randint(1, 3), "10.0.0.1", "fail", t, len(rows)))
        t += rnd.choice([0, 1, 1, 1, 2])
    rows.append((1, "10.0.0.1", "success", t, len(rows)))
    df = spark.createDataFrame(rows, SCHEMA)
    assert sorted(tuple(r) for r in ip_fail_bursts(df).collect()) == model_bursts(rows, key=1)
