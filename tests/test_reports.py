"""Reports built from other jobs: round trips and recomputation in Python."""

import datetime as dt
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tidemark.operators.orders import receipt_lag_daily
from tidemark.plans import ads, logins, topics
from tidemark.sources.lines import BEHAVIOR_LAYOUT, parse_lines, parse_topic
from tidemark.sources.tables import read_table


def _local_day(ts):
    return dt.datetime.fromtimestamp(ts + 8 * 3600, dt.timezone.utc).date()


def test_user_risk_daily_recomputed(spark, sf_mid):
    want = defaultdict(lambda: [0, 0, 0])
    for r in logins.login_fail_bursts(spark, sf_mid).collect():
        w = want[(r.user_id, _local_day(r.first_ts))]
        w[0] += 1
        w[1] += r.fails
    for r in ads.ad_blacklist_warnings(spark, sf_mid).collect():
        want[(r.user_id, r.day)][2] += 1
    got = {(r.user_id, r.day): [r.login_bursts, r.failed_logins, r.ad_floods]
           for r in logins.user_risk_daily(spark, sf_mid).collect()}
    assert got == dict(want)


def test_replay_lines_parse_back(spark, odd_dir):
    replay = topics.topic_replay(spark, odd_dir)
    parsed = parse_lines(replay.select(F.col("seq").alias("line_id"), "value"), BEHAVIOR_LAYOUT).rows
    b = read_table(spark, odd_dir, "user_behavior")
    # A NULL behaviour is written as an empty field and reads back as empty text;
    # a NULL category leaves an empty number field, which the parser rejects.
    complete = b.where(F.col("category_id").isNotNull()).withColumn("behavior", F.coalesce("behavior", F.lit("")))
    complete = complete.where(~F.col("behavior").contains(","))
    want = sorted(complete.select("seq", "user_id", "item_id", "category_id", "behavior", "ts").collect())
    got = sorted(parsed.select(F.col("line_id").alias("seq"), "user_id", "item_id", "category_id", "behavior", "ts")
                 .collect())
    assert got == want


def test_reject_reasons_match_parsers(spark, sf_mid):
    lines = read_table(spark, sf_mid, "topic_lines")
    got = Counter()
    for r in topics.topic_reject_reasons_hourly(spark, sf_mid).collect():
        got[r.topic] += r.messages
    want = Counter({t: parse_topic(lines, t).rejects.count() for t in ("user_behavior", "ad_click", "login", "order")})
    assert +got == +want
    bad = Counter()
    for r in topics.topic_arrival_counts(spark, sf_mid).collect():
        bad[r.topic] += r.bad_messages
    assert +bad == +want


def test_receipt_lag(spark):
    # Made-up payments and receipts for the test.
    orders = spark.createDataFrame(
        [(1, "pay", "a", 86400 + 10, 1), (2, "pay", "b", 86400 + 20, 2), (3, "pay", "c", 86400 + 30, 3),
         (4, "pay", "d", 86400 + 40, 4), (5, "create", "", 86400, 5)],
        "order_id bigint, event_type string, tx_id string, ts bigint, seq bigint")
    receipts = spark.createDataFrame(
        [("a", "wechat", 86400 + 12, 1), ("b", "wechat", 86400 + 26, 2), ("c", "alipay", 86400 + 31, 3),
         ("c", "alipay", 86400 + 31, 4), ("zz", "alipay", 5, 5)],
        "tx_id string, pay_channel string, ts bigint, seq bigint")
    got = {r.pay_channel: (r.day.isoformat(), r.n, r.p50, r.p99) for r in receipt_lag_daily(orders, receipts).collect()}
    assert got == {"wechat": ("1970-01-02", 2, 2, 6), "alipay": ("1970-01-02", 1, 1, 1)}
