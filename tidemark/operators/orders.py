"""Order-payment detectors and reports.

An order's events are creates and pays (event types compared exactly).
Each distinct (order, create time) is judged on its own.  "A pay within the
deadline" is answered by the nearest pay before or after each create, an
as-of lookup computed per (order, hour) piece with the latest pay of
neighbouring pieces carried over: never pairwise joins, and never one task
for one order's whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import event_time, floor_div, utc_day
from tidemark.operators.scan import last_marked_before

TIMEOUT_S = 900
CREATE = "create"
PAY = "pay"


def _events(orders: DataFrame) -> DataFrame:
    """(order_id, ts, kind) of creates (kind 0) and pays (kind 1)."""
    return (orders.where(F.col("event_type").isin(CREATE, PAY))
            .select("order_id", "ts", F.when(F.col("event_type") == PAY, 1).otherwise(0).alias("kind")))


def _next_pay(ev: DataFrame, tie: Column, out_col: str) -> DataFrame:
    """Add ``out_col``: time of the first pay at or after each row, in
    (ts, tie) order within the order.  Scans the order's events backwards
    with the bucketed latest-mark lookup."""
    r = ev.withColumn("_rts", -F.col("ts")).withColumn("_rtie", -tie)
    m = last_marked_before(r, ["order_id"], "_rts", "_rtie", F.col("kind") == 1, "_np")
    return m.withColumn(out_col, -F.col("_np.ts")).drop("_rts", "_rtie", "_np")


def _prev_pay(ev: DataFrame, tie: Column, out_col: str) -> DataFrame:
    """Add ``out_col``: time of the last pay at or before each row."""
    m = last_marked_before(ev.withColumn("_tie", tie), ["order_id"], "ts", "_tie", F.col("kind") == 1, "_pp")
    return m.withColumn(out_col, F.col("_pp.ts")).drop("_tie", "_pp")


def judged_creates(orders: DataFrame, timeout_s: int = TIMEOUT_S, before_s: int = 0) -> DataFrame:
    """Distinct creates with ``paid``: a pay of the order lies in
    ``[c - before_s, c + timeout_s]``.  The nearest pay on each side comes
    from a bucketed as-of lookup over the order's events (a pay at the same
    second counts on both sides), so no pairs are formed and an order with
    very many events is spread over its hours."""
    ev = _events(orders)
    # At equal times pays sort before creates looking back and after them looking forward.
    nxt = _next_pay(ev, F.col("kind"), "next_pay")
    paid = F.coalesce(F.col("next_pay") - F.col("ts") <= timeout_s, F.lit(False))
    if before_s:
        nxt = _prev_pay(nxt, -F.col("kind"), "prev_pay")
        paid = paid | F.coalesce(F.col("ts") - F.col("prev_pay") <= before_s, F.lit(False))
    return (nxt.where(F.col("kind") == 0).select("order_id", F.col("ts").alias("create_ts"), paid.alias("paid"))
            .distinct())


def timeout_msg(order_id: Column) -> Column:
    return F.concat(order_id.cast("string"), F.lit(" is time out"))


def unpaid_timeouts(orders: DataFrame, timeout_s: int = TIMEOUT_S) -> DataFrame:
    """Creates without a pay in ``[c, c + timeout]``: order_id, create_ts, msg."""
    j = judged_creates(orders, timeout_s)
    return j.where(~F.col("paid")).select("order_id", "create_ts", timeout_msg(F.col("order_id")).alias("msg"))


def unpaid_either_side(orders: DataFrame, timeout_s: int = TIMEOUT_S) -> DataFrame:
    """Creates without a pay in ``[c - timeout, c + timeout]``."""
    j = judged_creates(orders, timeout_s, before_s=timeout_s)
    return j.where(~F.col("paid")).select("order_id", "create_ts", timeout_msg(F.col("order_id")).alias("msg"))


def pending_as_of(orders: DataFrame, as_of: int | None = None, timeout_s: int = TIMEOUT_S) -> DataFrame:
    """State of every create seen by ``as_of`` (epoch seconds): paid,
    timeout or pending.  Without ``as_of`` the latest event time of the log
    is used, as a scalar subquery of the same plan."""
    moment = orders.agg(F.max("ts")).scalar() if as_of is None else F.lit(as_of).cast("long")
    seen = orders.where(F.col("ts") <= moment)
    j = judged_creates(seen, timeout_s)
    deadline = F.col("create_ts") + timeout_s
    state = (F.when(F.col("paid"), F.lit("paid"))
             .when(deadline < moment, F.lit("timeout")).otherwise(F.lit("pending")))
    return j.select("order_id", "create_ts", deadline.alias("deadline_ts"), state.alias("state"))


def pay_outcomes(orders: DataFrame, timeout_s: int = TIMEOUT_S) -> DataFrame:
    """Every create row succeeds with the first later pay of its order in
    (ts, seq) order if that pay is less than ``timeout_s`` after it, else
    times out.  The next pay comes from the bucketed backward lookup."""
    rows = orders.where(F.col("event_type").isin(CREATE, PAY)).select(
        "order_id", "ts", "seq", F.when(F.col("event_type") == PAY, 1).otherwise(0).alias("kind"))
    nxt = _next_pay(rows, F.col("seq"), "next_pay")
    creates = nxt.where(F.col("kind") == 0)
    ok = F.col("next_pay").isNotNull() & (F.col("next_pay") - F.col("ts") < timeout_s)
    return creates.select(
        F.col("seq").alias("create_seq"), "order_id", F.col("ts").alias("create_ts"),
        F.when(ok, F.col("next_pay")).alias("pay_ts"),
        F.when(ok, F.lit("success")).otherwise(F.lit("timeout")).alias("result"),
        F.concat(F.col("order_id").cast("string"),
                 F.when(ok, F.lit(" is success")).otherwise(F.lit(" is time out"))).alias("msg"))


def receipt_reconcile(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Payments and provider receipts matched by exact tx_id (full outer join
    of per-tx summaries, so repeated rows never add output rows)."""
    pays = (orders.where((F.col("event_type") == PAY) & F.col("tx_id").isNotNull() & (F.col("tx_id") != ""))
            .groupBy("tx_id").agg(F.min("order_id").alias("order_id"), F.min("ts").alias("pay_ts")))
    rec = receipts.groupBy("tx_id").agg(
        F.min("ts").alias("receipt_ts"),
        F.min_by("pay_channel", F.struct("ts", "seq")).alias("pay_channel"),
        F.lit(True).alias("_r"))
    j = pays.withColumn("_p", F.lit(True)).join(rec, "tx_id", "full_outer")
    status = (F.when(F.col("_p") & F.col("_r"), "matched").when(F.col("_p"), "pay_only").otherwise("receipt_only"))
    return j.select("tx_id", "order_id", "pay_ts", "receipt_ts", "pay_channel", status.alias("status"))


def timeout_rate_hourly(orders: DataFrame, timeout_s: int = TIMEOUT_S, size_s: int = 3600) -> DataFrame:
    """Per hour of creation: creates, paid in time, timed out and the rate."""
    j = judged_creates(orders, timeout_s)
    g = (j.groupBy(((floor_div("create_ts", size_s) + 1) * size_s).alias("we"))
         .agg(F.count(F.lit(1)).alias("creates"), F.count(F.when(F.col("paid"), 1)).alias("paid")))
    return g.select(event_time("we").alias("window_end"), "creates", "paid",
                    (F.col("creates") - F.col("paid")).alias("timed_out"),
                    ((F.col("creates") - F.col("paid")) / F.col("creates")).cast("double").alias("timeout_rate"))


def pay_delays(orders: DataFrame) -> DataFrame:
    """Per distinct create, seconds to the first pay at or after it (creates
    never paid afterwards are left out)."""
    nxt = _next_pay(_events(orders), F.col("kind"), "next_pay")
    return (nxt.where((F.col("kind") == 0) & F.col("next_pay").isNotNull())
            .select("order_id", F.col("ts").alias("create_ts"), (F.col("next_pay") - F.col("ts")).alias("delay"))
            .distinct())


def pay_delay_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the pay delay per UTC
    day of creation; the rank error is at most ``1 / accuracy`` of the day's
    delays, with fixed memory per day."""
    d = pay_delays(orders)
    g = d.groupBy(utc_day("create_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return g.select("day", "n", F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p90"),
                    F.col("q")[2].cast("long").alias("p99"))


def receipt_lag_daily(orders: DataFrame, receipts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Seconds from a payment to its provider's first receipt, per pay
    channel and UTC day of the payment: count and approximate quartiles
    and 99th percentile.  Built on the tx_id reconciliation, so repeated
    rows never count twice."""
    matched = receipt_reconcile(orders, receipts).where(F.col("status") == "matched")
    lag = matched.select(utc_day("pay_ts").alias("day"), "pay_channel",
                         (F.col("receipt_ts") - F.col("pay_ts")).alias("lag_s"))
    g = lag.groupBy("day", "pay_channel").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("lag_s", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return g.select("day", "pay_channel", "n", F.col("q")[0].cast("long").alias("p50"),
                    F.col("q")[1].cast("long").alias("p90"), F.col("q")[2].cast("long").alias("p99"))
