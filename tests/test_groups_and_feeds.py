"""Attack groups, the alert feed and line repair against plain versions."""

import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators.logins import attack_groups
from tidemark.operators.numbering import number_rows
from tidemark.operators.topics import repair_rejects
from tidemark.plans import alerts, topics
from tidemark.schemas import LOGIN_LOG, TOPIC_LINES


def plain_groups(links):
    group = {}
    for user, ip in links:
        group.setdefault(("u", user), {("u", user)})
        group.setdefault(("i", ip), {("i", ip)})
        joined = group[("u", user)] | group[("i", ip)]
        for x in joined:
            group[x] = joined
    return {(u, min(x for k, x in g if k == "u"), sum(k == "u" for k, _ in g), sum(k == "i" for k, _ in g)) for (kind, u), g in group.items() if kind == "u"}


@pytest.mark.parametrize("links", [
    [(u, f"10.0.0.{random.Random(u).randrange(90)}") for u in range(60)] + [(u, f"10.0.0.{random.Random(-u - 1).randrange(90)}") for u in range(60)],
    [(u, f"10.0.0.{i}") for u in range(40) for i in (u, u + 1)],  # one long chain
    [],
])
def test_attack_groups(spark, links):
    """Every made-up link fails twice; a single failure, a null address and a success link nothing."""
    rows = [(u, ip, "fail", 1, 2 * i + j) for i, (u, ip) in enumerate(links) for j in range(2)]
    rows += [(900, "10.0.0.1", "fail", 1, -1), (901, None, "fail", 1, -2), (901, None, "fail", 1, -3), (902, "", "fail", 1, -4), (902, "", "fail", 1, -5), (903, "10.0.0.2", "success", 1, -6)]
    got = attack_groups(spark.createDataFrame(rows, LOGIN_LOG)).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == plain_groups(links)


def test_alert_feed_is_numbered_in_order(spark, sf_small):
    rows = sorted(alerts.alert_feed(spark, sf_small).collect())
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1)) and {r["kind"] for r in rows} >= {"login_burst", "order_timeout"}
    order = [(r["alert_ts"], r["kind"], r["subject_id"], r["ad_id"] or 0) for r in rows]
    assert order == sorted(order)
    assert rows[0]["value"] == ",".join("" if v is None else str(v) for v in rows[0][1:5])


def test_number_rows_with_ties_and_nulls(spark):
    rows = [(i % 3 or None, i % 7) for i in range(50)]
    got = sorted(number_rows(spark.createDataFrame(rows, "a int, b int"), ["a", "b"]).collect(), key=lambda r: r["position"])
    assert [r["position"] for r in got] == list(range(1, 51)) and [tuple(r)[:2] for r in got] == sorted(rows, key=lambda r: (r[0] or 0, r[1]))
    assert number_rows(spark.createDataFrame([], "a int"), ["a"]).count() == 0


def test_repair(spark):
    good = "1,2,3,pv,1700000000"
    cases = {"\ufeff1,2,3,pv,1700000000\r": good, " 1 ,2, 3,pv,1700000000123": good, "1,2,3,pv,2023-11-14 22:13:20": good, "1,2,3,pv,2023-02-31 22:13:20": None,
             "1,2,3,pv": None, "": None, "x,2,3,pv,1700000000": None, "1,2,3,PV ,1700000000 ": "1,2,3,PV,1700000000", "1,2,3,pv,17000000001234": None}
    rows = [(i, "user_behavior", value, None) for i, value in enumerate([*cases, good])] + [(99, "other", "x", None)]
    got = {r["value"]: r["repaired"] for r in repair_rejects(spark.createDataFrame(rows, TOPIC_LINES)).collect()}
    assert got == cases


def test_repaired_lines_are_delivered_or_kept(spark, sf_small):
    lines = topics.topic_lines_repair(spark, sf_small)
    done = topics.repaired_topic(spark, sf_small, "order")
    assert done.rows.count() == lines.where("topic = 'order' and repaired is not null").count() > 0
    assert done.rejects.select("line_id").exceptAll(lines.where(F.col("repaired").isNull() & (F.col("topic") == "order")).select("line_id")).isEmpty()
