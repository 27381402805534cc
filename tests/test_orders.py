"""Order detectors on the shapes of the bundled payment cases."""

from tidemark.operators.orders import (pay_delays, pay_outcomes, pending_as_of, receipt_reconcile,
                                       unpaid_either_side, unpaid_timeouts)

SCHEMA = "order_id bigint, event_type string, tx_id string, ts bigint, seq bigint"
# Made-up orders for the test.
ROWS = [
    (1, "create", "", 1000, 1), (1, "pay", "t1", 1002, 2),            # paid after 2 s
    (2, "create", "", 1000, 3), (2, "pay", "t2", 1000, 9),            # same second, pay arrives later
    (3, "create", "", 1000, 4),                                       # never paid
    (4, "create", "", 1000, 5), (4, "pay", "t4", 2072, 10),           # paid after 1,072 s
    (5, "pay", "t5a", 0, 6), (5, "create", "", 1071, 7), (5, "pay", "t5b", 2071, 11),  # before and long after
    (6, "create", "", 1000, 8), (6, "pay", "t6", 1900, 12),           # exactly on the deadline
    (7, "pay", "t7", 500, 13), (7, "create", "", 1000, 14),           # pay 500 s before the create
    (8, "create", "", 1000, 15), (8, "create", "", 1000, 16),         # a re-sent create, never paid
    (9, "CREATE", "", 1000, 17), (9, "Pay", "t9", 1001, 18),          # other event types are ignored
]


def test_unpaid_timeouts(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = sorted((r.order_id, r.create_ts, r.msg) for r in unpaid_timeouts(df).collect())
    assert got == [(3, 1000, "3 is time out"), (4, 1000, "4 is time out"), (5, 1071, "5 is time out"),
                   (7, 1000, "7 is time out"), (8, 1000, "8 is time out")]


def test_either_side(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = sorted(r.order_id for r in unpaid_either_side(df).collect())
    assert got == [3, 4, 5, 8]


def test_outcomes(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {r.create_seq: (r.result, r.pay_ts, r.msg) for r in pay_outcomes(df).collect()}
    assert got[1] == ("success", 1002, "1 is success")
    assert got[3] == ("success", 1000, "2 is success")
    assert got[4][0] == "timeout" and got[4][1] is None and got[4][2] == "3 is time out"
    assert got[5][0] == "timeout" and got[7][0] == "timeout"
    assert got[8][0] == "timeout"  # 900 s is not under 900 s
    assert got[15][0] == got[16][0] == "timeout"
    assert 17 not in got


def test_pending_and_delays(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    st = {(r.order_id, r.create_ts): r.state for r in pending_as_of(df, 1500).collect()}
    assert st[(1, 1000)] == "paid" and st[(3, 1000)] == "pending" and (5, 1071) in st
    st2 = {(r.order_id, r.create_ts): r.state for r in pending_as_of(df, 1901).collect()}
    assert st2[(3, 1000)] == "timeout" and st2[(6, 1000)] == "paid"
    d = {(r.order_id, r.create_ts): r.delay for r in pay_delays(df).collect()}
    assert d[(1, 1000)] == 2 and d[(2, 1000)] == 0 and d[(4, 1000)] == 1072 and (3, 1000) not in d


def test_reconcile(spark):
    orders = spark.createDataFrame(ROWS, SCHEMA)
    # Made-up receipts for the test: one repeated, one without a payment, one with a null channel.
    rec = spark.createDataFrame([("t1", "wechat", 1003, 1), ("t1", "alipay", 1003, 2), ("zz", "alipay", 5, 3),
                                 ("t2", None, 1001, 4)], "tx_id string, pay_channel string, ts bigint, seq bigint")
    got = {r.tx_id: (r.order_id, r.status, r.pay_channel) for r in receipt_reconcile(orders, rec).collect()}
    assert got["t1"] == (1, "matched", "wechat")
    assert got["t2"] == (2, "matched", None)
    assert got["zz"] == (None, "receipt_only", "alipay")
    assert got["t4"] == (4, "pay_only", None)
    assert "t9" not in got
