"""Recommendations and takeovers on made-up rows, and the daily report against the jobs that it sums up."""

from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import functions as F
from tidemark.operators.logins import takeovers
from tidemark.plans import ads, logins, market, orders, report, weblog
from tidemark.schemas import LOGIN_LOG


def test_takeovers(spark):
    """Made-up logins of users who are attacked from address b."""
    home, tries = ("a", "success"), [("b", "fail")] * 2
    cases = {1: [home, *tries, ("b", "success"), *tries, ("b", "success")], 2: [*tries, ("b", "success"), home], 3: [home, tries[0], ("b", "success")],
             4: [home, *tries], 5: [home, *tries, ("", "success"), (None, "success"), ("b", "Success")], 6: [("b", "success"), home, *tries, ("b", "success")]}
    rows = [(u, ip, status, 7 if u == 1 else k, k) for u, steps in cases.items() for k, (ip, status) in enumerate(steps)]
    assert [tuple(r) for r in takeovers(spark.createDataFrame(rows, LOGIN_LOG)).collect()] == [(1, "b", 7, 7, 2)]


def test_daily_report_sums_up_the_jobs(spark, sf_small, odd_dir):
    def day(seconds):
        return (datetime(1970, 1, 1) + timedelta(seconds=seconds, hours=8)).date()

    for folder in (sf_small, odd_dir):
        behavior = spark.read.parquet(f"{folder}/user_behavior.parquet").collect()
        creates = spark.read.parquet(f"{folder}/order_log.parquet").where("event_type = 'create'").select("order_id", "ts").distinct()
        pay_only = orders.order_receipt_reconcile(spark, folder).where("status = 'pay_only'")
        times = {
            "page_views": [r["ts"] for r in behavior],
            "requests": [r[0] for r in weblog.access_log_parse(spark, folder).select(F.unix_seconds("ts")).collect()],
            "installs": [r["install_ts_ms"] // 1000 for r in market.install_attribution(spark, folder).collect()],
            "ad_clicks": [r["ts"] for r in ads.ad_clicks_capped(spark, folder).collect()],
            "ad_floods": [r["ts"] for r in ads.ad_blacklist_warnings(spark, folder).collect()],
            "login_bursts": [r["first_ts"] for r in logins.login_fail_bursts(spark, folder).collect()],
            "orders": [r["ts"] for r in creates.collect()],
            "unpaid": [r["create_ts"] for r in orders.order_unpaid_timeouts(spark, folder).collect()],
            "missing_receipts": [r["pay_ts"] for r in pay_only.collect()],
        }
        want = {name: Counter(map(day, found)) for name, found in times.items()}
        want["visitors"] = Counter(d for d, _ in {(day(r["ts"]), r["user_id"]) for r in behavior if r["behavior"] == "pv"})
        got = {r["day"]: r.asDict() for r in report.site_daily_report(spark, folder).collect()}
        assert set(got) == set().union(*want.values())
        assert all(r[name] == want[name][d] for d, r in got.items() for name in report.FIGURES)
