"""Approximate jobs stay within their stated error on the real tables."""

import datetime as dt
import math

from pyspark.sql import functions as F

from tidemark.plans import market, orders, traffic
from tidemark.operators.orders import pay_delays
from tidemark.operators.trending import hot_items_approx, item_views_sliding
from tidemark.sources.tables import read_table


def test_hot_items_approx_bounds(spark, sf_mid):
    b = read_table(spark, sf_mid, "user_behavior")
    exact = item_views_sliding(b)
    n_w = {r.window_end: r.n for r in exact.groupBy("window_end").agg(F.sum("views").alias("n")).collect()}
    counts = {}
    for r in exact.collect():
        counts.setdefault(r.window_end, {})[r.item_id] = r.views
    for tracked in (10000, 64):
        approx = hot_items_approx(b, max_items_tracked=tracked).collect()
        got = {}
        for r in approx:
            got.setdefault(r.window_end, []).append(r)
        for we, c in counts.items():
            n = n_w[we]
            rep = got.get(we, [])
            assert len(rep) <= 5
            for r in rep:
                assert c.get(r.item_id, 0) <= r.views_est <= c.get(r.item_id, 0) + 0.001 * n + (
                    0 if tracked == 10000 else n)
            if tracked == 10000:
                top = sorted(c.values(), reverse=True)
                c5 = top[4] if len(top) >= 5 else 0
                must = {i for i, v in c.items() if v > c5 + 0.002 * n}
                assert must <= {r.item_id for r in rep}


def test_unique_visitors_approx(spark, sf_mid):
    exact = {r.window_end: r.visitors for r in traffic.unique_visitors_hourly(spark, sf_mid).collect()}
    for r in traffic.unique_visitors_approx(spark, sf_mid).collect():
        assert abs(r.visitors_est - exact[r.window_end]) <= 0.05 * exact[r.window_end]


def test_market_users_approx(spark, sf_mid):
    m = read_table(spark, sf_mid, "market_log").where(F.col("channel").isNotNull())
    exact = {(r.day, r.channel): r.n for r in m.groupBy(
        F.to_date(F.timestamp_millis("ts_ms")).alias("day"), "channel").agg(F.count_distinct("user_id").alias("n"))
        .collect()}
    got = market.market_users_daily_approx(spark, sf_mid).collect()
    assert len(got) == len(exact)
    for r in got:
        assert abs(r.users_est - exact[(r.day, r.channel)]) <= 0.05 * exact[(r.day, r.channel)]


def test_pay_delay_quantiles(spark, sf_mid):
    d = pay_delays(read_table(spark, sf_mid, "order_log")).collect()
    by_day = {}
    for r in d:
        day = dt.datetime.fromtimestamp(r.create_ts, dt.timezone.utc).date()
        by_day.setdefault(day, []).append(r.delay)
    for r in orders.order_pay_delay_quantiles(spark, sf_mid).collect():
        xs = sorted(by_day[r.day])
        n = len(xs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert xs[lo - 1] <= v <= xs[hi - 1]


def test_bitmap_never_exceeds_exact(spark, sf_mid):
    exact = {r.window_end: r.visitors for r in traffic.unique_visitors_hourly(spark, sf_mid).collect()}
    for r in traffic.unique_visitors_bitmap(spark, sf_mid).collect():
        assert r.visitors <= exact[r.window_end]
