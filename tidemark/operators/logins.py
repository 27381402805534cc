"""Login-risk detectors.

Bursts: per key, failures and successes in (ts, seq) order.  With no burst
open, a failure at ``t0`` opens one with deadline ``t0 + horizon``
(inclusive); later failures up to the deadline join it, a success up to the
deadline cancels it, and the first failure after the deadline opens a new
one.  A burst with at least ``min_fails`` failures gives one warning.

After a success, or after a gap longer than the horizon, no burst can be
open, so the event stream of a key is cut into segments there.  An attack
without a pause is one long segment, so segments are cut again into pieces
of ten minutes.  All that a piece needs to know of those before it is when
the open burst began, which is one of ``horizon + 1`` cases; each piece
gives its outcome for all cases, and the pieces' outcomes are then chained.

Pairs and triples: adjacent rows of a user (any status) that all failed,
found from the rows just before each row in (ts, seq) order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import floor_div
from tidemark.operators.groups import linked_groups
from tidemark.operators.scan import last_marked_before, with_previous

HORIZON_S = 2
MIN_FAILS = 2
FAIL = "fail"
SUCCESS = "success"
MSG = "login fail"
PIECE_S = 600
LONG_AGO = -(1 << 60)


def _segments(events: DataFrame, key: str, horizon_s: int) -> DataFrame:
    """Add ``segment``: (ts, seq) of the event that opened the event's
    segment.  A segment opens at a key's first event, after a success, and
    after a gap longer than the horizon.  Predecessors and the latest
    opening are found per (key, hour) piece, so a key with a large share of
    the events is spread over its hours."""
    p = with_previous(events, [key], "ts", "seq", ["ts", "is_fail"], keep_bucket=True)
    opens = (F.col("prev1_ts").isNull() | (F.col("ts") - F.col("prev1_ts") > horizon_s)
             | ~F.col("prev1_is_fail"))
    return last_marked_before(p, [key], "ts", "seq", opens, "segment").drop("prev1_ts", "prev1_is_fail")


def _burst_starts(seg: DataFrame, key: str, horizon_s: int) -> DataFrame:
    """``k``, ``s``, ``second`` and ``first_ts``: when the burst began that
    each second of a key's segment belongs to.  No array holds more than the
    seconds of one piece, or one short entry for each piece of a segment."""
    pieces = seg.groupBy(F.col(key).alias("k"), F.col("segment").alias("s"), floor_div("ts", PIECE_S).alias("piece")).agg(
        F.array_sort(F.collect_set("ts")).alias("seconds"))
    before = F.col("piece") * PIECE_S - 1

    def begun(first, ts):
        return F.when(ts > first + horizon_s, ts).otherwise(first)

    cases = F.transform(F.sequence(F.lit(0), F.lit(horizon_s)),
                        lambda reach: F.aggregate("seconds", before + reach - horizon_s, begun))
    earlier = Window.partitionBy("k", "s").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    chained = pieces.withColumn("outcome", F.struct(before.alias("before"), cases.alias("cases"))).withColumn(
        "earlier", F.collect_list("outcome").over(earlier))
    opened = F.aggregate("earlier", F.lit(LONG_AGO).cast("long"), lambda first, x: F.get(
        x["cases"], F.greatest(F.lit(0), first + horizon_s - x["before"]).cast("int")))
    start = F.struct(opened.alias("first_ts"), F.array().cast("array<struct<second:bigint,first_ts:bigint>>").alias("out"))

    def place(acc, ts):
        first = begun(acc["first_ts"], ts)
        return F.struct(first.alias("first_ts"), F.concat(
            acc["out"], F.array(F.struct(ts.alias("second"), first.alias("first_ts")))).alias("out"))

    return chained.select("k", "s", F.inline(F.aggregate("seconds", start, place, lambda acc: acc["out"])))


def _placed(logins: DataFrame, key: str, horizon_s: int) -> DataFrame:
    """Failures and successes with ``first_ts``, when the burst began that each belongs to."""
    ev = (logins.where(F.col("status").isin(FAIL, SUCCESS))
          .select(key, *([] if key == "user_id" else ["user_id"]), "ts", "seq",
                  (F.col("status") == FAIL).alias("is_fail")))
    seg = _segments(ev, key, horizon_s)
    starts = _burst_starts(seg, key, horizon_s)
    return seg.join(starts, F.col(key).eqNullSafe(F.col("k")) & (F.col("segment") == F.col("s"))
                    & (F.col("ts") == F.col("second")))


def open_burst_rows(logins: DataFrame, key: str, before_ts: int, horizon_s: int = HORIZON_S) -> DataFrame:
    """Rows before ``before_ts`` whose bursts can still grow or be cancelled
    by rows from then on, in the columns of ``logins``.  The rows of earlier
    bursts change nothing any more."""
    placed = _placed(logins.where(F.col("ts") < before_ts), key, horizon_s)
    status = F.when(F.col("is_fail"), F.lit(FAIL)).otherwise(F.lit(SUCCESS))
    return placed.where(F.col("first_ts") >= before_ts - horizon_s).withColumn("status", status).select(*logins.columns)


def fail_bursts(logins: DataFrame, key: str = "user_id", horizon_s: int = HORIZON_S,
                min_fails: int = MIN_FAILS) -> DataFrame:
    """Warnings per key: ``key``, first_ts, last_ts, fails, users (distinct
    user ids among the burst's failures)."""
    placed = _placed(logins, key, horizon_s)
    users = F.lit(1) if key == "user_id" else F.count_distinct(F.when(F.col("is_fail"), F.col("user_id")))
    # A success ends its segment, so it can only cancel the burst that it falls into.
    bursts = placed.groupBy(key, "segment", "first_ts").agg(
        F.max(F.when(F.col("is_fail"), F.col("ts"))).alias("last_ts"), F.count_if("is_fail").alias("fails"),
        users.cast("long").alias("users"), F.bool_and("is_fail").alias("lasted"))
    return bursts.where(F.col("lasted") & (F.col("fails") >= min_fails)).select(key, "first_ts", "last_ts", "fails", "users")


def user_fail_bursts(logins: DataFrame, horizon_s: int = HORIZON_S, min_fails: int = MIN_FAILS) -> DataFrame:
    """Per-user burst warnings: user_id, first_ts, last_ts, fails, msg."""
    return fail_bursts(logins, "user_id", horizon_s, min_fails).select(
        "user_id", "first_ts", "last_ts", "fails", F.lit("").alias("msg"))


def ip_fail_bursts(logins: DataFrame, horizon_s: int = HORIZON_S, min_fails: int = MIN_FAILS) -> DataFrame:
    """Per-address burst warnings, ignoring rows without an address."""
    rows = logins.where(F.col("ip").isNotNull() & (F.col("ip") != ""))
    return fail_bursts(rows, "ip", horizon_s, min_fails)


def consecutive_fails(logins: DataFrame, steps: int = 2, within_s: int = HORIZON_S,
                      inclusive: bool = False) -> DataFrame:
    """Runs of ``steps`` adjacent rows of a user, all failed, whose last and
    first times differ by less than ``within_s`` (or at most, with
    ``inclusive``).  Matches may overlap.  The rows before each row come
    from the bucketed predecessor lookup."""
    if steps < 2:
        raise ValueError("a pattern needs at least two steps")
    back = steps - 1
    r = with_previous(logins.select("user_id", "ts", "seq", "status"), ["user_id"], "ts", "seq",
                      ["ts", "seq", "status"], n=back)
    span = F.col("ts") - F.col(f"prev{back}_ts")
    ok = (F.col("status") == FAIL)
    for i in range(1, steps):
        ok = ok & (F.col(f"prev{i}_status") == FAIL)
    ok = ok & (span <= within_s if inclusive else span < within_s)
    return r.where(ok).select("user_id", F.col(f"prev{back}_seq").alias("first_seq"), F.col("seq").alias("last_seq"),
                              F.col(f"prev{back}_ts").alias("first_ts"), F.col("ts").alias("last_ts"),
                              F.lit(MSG).alias("msg"))


def attack_groups(logins: DataFrame, min_fails: int = MIN_FAILS) -> DataFrame:
    """Users and addresses that failed logins connect: user_id, group_id (the
    group's smallest user), and how many users and addresses the group has."""
    fails = logins.where((F.col("status") == FAIL) & (F.col("ip") != ""))
    links = fails.groupBy("user_id", "ip").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_fails).select("user_id", "ip")
    groups = linked_groups(links, "user_id", "ip")
    ips = links.join(groups, "user_id").groupBy("group_id").agg(F.count_distinct("ip").alias("ips"))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("users")).join(ips, "group_id")
    return groups.join(sizes, "group_id").select("user_id", "group_id", "users", "ips")


def takeovers(logins: DataFrame, min_fails: int = MIN_FAILS) -> DataFrame:
    """Users who first get in from an address after failures from there, and had got in from another one before.

    Failures count if no success of the same user and address precedes
    them.  That is found per (user, address, hour), so a long attack on one
    account is spread over tasks.
    """
    rows = logins.where(F.col("status").isin(FAIL, SUCCESS) & (F.col("ip") != "")).select("user_id", "ip", "status", "ts", "seq")
    success = F.col("status") == SUCCESS
    placed = last_marked_before(rows, ["user_id", "ip"], "ts", "seq", success, "got_in")
    before = F.col("got_in").isNull()
    pairs = placed.groupBy("user_id", "ip").agg(
        F.min(F.when(before, F.col("ts"))).alias("first_fail_ts"), F.min(F.when(success, F.struct("ts", "seq"))).alias("success"),
        F.count_if(before).alias("fails")).where("success is not null")
    known = rows.where(success).groupBy("user_id").agg(F.min(F.struct("ts", "seq")).alias("first"))
    found = pairs.where(F.col("fails") >= min_fails).join(known, "user_id").where(F.col("first") < F.col("success"))
    return found.select("user_id", "ip", "first_fail_ts", F.col("success.ts").alias("success_ts"), "fails")
