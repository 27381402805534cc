"""Streaming jobs equal their batch twins over non-late rows, across several
micro-batches and a stop and restart from the checkpoint."""

import glob
import os
import random
import tempfile
import time
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import rows_of_spark
from tidemark.operators import ads, logins, market, orders, traffic, trending, weblog
from tidemark.operators.lateness import flag_late
from tidemark.schemas import FEEDS
from tidemark.session import new_run_dir
from tidemark.sources.access_log import parse_access_log
from tidemark.sources.lines import parse_topic
from tidemark.sources.tables import read_table, read_table_stream, read_text_stream
from tidemark.streaming import jobs as sj

PARTS = 4


def write_parts(spark, src_dir, name, order, out_dir, parts):
    """Write feed ``name`` as ``parts`` files in arrival order, one by one."""
    df = read_table(spark, src_dir, name)
    tagged = df.withColumn("_p", F.ntile(PARTS).over(Window.orderBy(order)))
    for i in parts:
        tagged.where(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(
            os.path.join(out_dir, f"{name}.parquet", f"part{i:02d}"))
        time.sleep(0.05)


def nonlate(df, bound, order="seq", ts="ts"):
    return flag_late(df, ts, order, bound).where(~F.col("late")).drop("late", "prev_max_ts")


def _url_batch(spark, base):
    p = parse_access_log(read_table(spark, base, "access_log")).rows.withColumn("ts_s", F.unix_seconds("ts"))
    return weblog.url_views_sliding(nonlate(p, 60, "line_id", "ts_s"))


def _topic_batch(spark, base):
    p = parse_topic(read_table(spark, base, "topic_lines"), "user_behavior").rows
    return trending.hot_items(nonlate(p, 3, "line_id"))


CASES = {
    "hot_items": ("user_behavior", "seq", sj.hot_items_job, "ranking",
                  lambda s, b: trending.hot_items(nonlate(read_table(s, b, "user_behavior"), 3))),
    "page_views": ("user_behavior", "seq", sj.page_views_job, "totals",
                   lambda s, b: traffic.page_views(nonlate(read_table(s, b, "user_behavior"), 3))),
    "ad_cap": ("ad_click_log", "seq", sj.ad_cap_job, "kept",
               lambda s, b: ads.capped_clicks(nonlate(read_table(s, b, "ad_click_log"), 3))),
    "ad_cap_warnings": ("ad_click_log", "seq", sj.ad_cap_job, "warnings",
                        lambda s, b: ads.blacklist_warnings(nonlate(read_table(s, b, "ad_click_log"), 3))),
    "ad_province": ("ad_click_log", "seq", sj.ad_province_job, "counts",
                    lambda s, b: ads.province_counts(ads.capped_clicks(nonlate(read_table(s, b, "ad_click_log"), 3)))),
    "login_bursts": ("login_log", "seq", sj.login_bursts_job, "warnings",
                     lambda s, b: logins.user_fail_bursts(nonlate(read_table(s, b, "login_log"), 3))),
    "login_pairs": ("login_log", "seq", sj.login_pairs_job, "matches",
                    lambda s, b: logins.consecutive_fails(nonlate(read_table(s, b, "login_log"), 3))),
    "order_timeouts": ("order_log", "seq", sj.order_timeouts_job, "alerts",
                       lambda s, b: orders.unpaid_timeouts(nonlate(read_table(s, b, "order_log"), 0))),
    "order_success": ("order_log", "seq", sj.order_outcomes_job, "success",
                      lambda s, b: orders.pay_outcomes(nonlate(read_table(s, b, "order_log"), 0))
                      .where("result = 'success'")),
    "order_timeout": ("order_log", "seq", sj.order_outcomes_job, "timeout",
                      lambda s, b: orders.pay_outcomes(nonlate(read_table(s, b, "order_log"), 0))
                      .where("result = 'timeout'")),
    "url_views": ("access_log", "line_id", sj.url_views_job, "counts", _url_batch),
    "topic_hot_items": ("topic_lines", "line_id", sj.topic_hot_items_job, "ranking", _topic_batch),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_stream_equals_batch_with_restart(spark, sf_small, case):
    feed, order, make_job, output, batch = CASES[case]
    feed_dir = tempfile.mkdtemp(prefix="feed-")
    job = make_job(new_run_dir(spark, f"test-{case}"))
    write_parts(spark, sf_small, feed, order, feed_dir, [1, 2])
    job.run(read_table_stream(spark, feed_dir, feed, 1))
    first = job.result(spark, output).count()
    write_parts(spark, sf_small, feed, order, feed_dir, [3, 4])
    job.run(read_table_stream(spark, feed_dir, feed, 1), end_of_input=True)
    want = batch(spark, sf_small)
    got = job.result(spark, output).select(*want.columns)
    assert rows_of_spark(got) == rows_of_spark(want)
    assert first <= got.count()


def test_replayed_batch_is_idempotent(spark, sf_small):
    """Running a micro-batch twice writes the same files once."""
    job = sj.hot_items_job(new_run_dir(spark, "test-replay"))
    batch = read_table(spark, sf_small, "user_behavior")
    job.step(batch, 0)
    job.step(batch, 0)
    job.finish(spark)
    want = trending.hot_items(nonlate(batch, 3))
    assert rows_of_spark(job.result(spark, "ranking").select(*want.columns)) == rows_of_spark(want)


def test_visitors_upsert_and_market_updates(spark, sf_small):
    feed_dir = tempfile.mkdtemp(prefix="feed-")
    write_parts(spark, sf_small, "user_behavior", "seq", feed_dir, [1, 2, 3, 4])
    got = sj.unique_visitors_stream_upsert(spark, feed_dir, 1)
    want = traffic.unique_visitors_bitmap(nonlate(read_table(spark, sf_small, "user_behavior"), 3))
    assert rows_of_spark(got.select(*want.columns)) == rows_of_spark(want)
    write_parts(spark, sf_small, "market_log", "seq", feed_dir, [1, 2, 3, 4])
    got = sj.market_channel_stream_updates(spark, feed_dir, 1)
    want = market.channel_daily(read_table(spark, sf_small, "market_log"))
    assert rows_of_spark(got.select(*want.columns)) == rows_of_spark(want)


def test_topic_landing_resumes(spark, sf_small):
    feed_dir = tempfile.mkdtemp(prefix="feed-")
    run = new_run_dir(spark, "test-landing")
    write_parts(spark, sf_small, "topic_lines", "line_id", feed_dir, [1, 2])
    sj.land_topic(spark, read_table_stream(spark, feed_dir, "topic_lines", 1), f"{run}/t", f"{run}/c")
    write_parts(spark, sf_small, "topic_lines", "line_id", feed_dir, [3, 4])
    sj.land_topic(spark, read_table_stream(spark, feed_dir, "topic_lines", 1), f"{run}/t", f"{run}/c")
    got = spark.read.parquet(f"{run}/t")
    assert rows_of_spark(got) == rows_of_spark(read_table(spark, sf_small, "topic_lines"))


def test_changelog_replays_to_ranking(spark, sf_small):
    feed_dir = tempfile.mkdtemp(prefix="feed-")
    write_parts(spark, sf_small, "user_behavior", "seq", feed_dir, [1, 2, 3, 4])
    changes = sj.hot_items_changelog(spark, feed_dir, 1)
    assert changes.where(~F.col("is_add")).count() > 0
    want = sj.sql_top5(nonlate(read_table(spark, sf_small, "user_behavior"), 3))
    assert rows_of_spark(sj.apply_changelog(changes)) == rows_of_spark(want)


def test_second_attempt_and_abandoned_attempt(spark, sf_small):
    """A batch replayed by a new attempt is counted once, and files of an
    attempt that never recorded progress are ignored."""
    run = new_run_dir(spark, "test-attempts")
    batch = read_table(spark, sf_small, "user_behavior")
    first = sj.hot_items_job(run)
    first.step(batch, 0)
    second = sj.hot_items_job(run)
    second.step(batch, 0)
    abandoned = sj.hot_items_job(run)
    for table in ("open", "ranking"):
        abandoned._write(spark.read.parquet(first.path(table)).drop("batch_id", "attempt").limit(50), table, 1)
    second.finish(spark)
    want = trending.hot_items(nonlate(batch, 3))
    got = second.result(spark, "ranking").select(*want.columns)
    assert rows_of_spark(got) == rows_of_spark(want)


@pytest.mark.parametrize("make_job, output, make_row", [
    (sj.hot_items_job, "ranking", lambda i: (i % 40, i % 7, 1, "pv", i, i)),
    (sj.order_timeouts_job, "alerts", lambda i: (i // 3, "create", "", i, i)),
    (sj.login_bursts_job, "warnings", lambda i: (i % 3, "10.0.0.1", "fail", i // 2, i)),
])
def test_a_batch_reads_as_much_however_long_the_stream_runs(spark, make_job, output, make_row):
    """Two hours of steady made-up rows per micro-batch."""
    job, rows, read, kept = make_job(new_run_dir(spark, "test-bounded")), 7200, [], []
    feed = {sj.hot_items_job: "user_behavior", sj.order_timeouts_job: "order_log", sj.login_bursts_job: "login_log"}[make_job]
    emit = job.outputs[output]

    def watched(before, lo, hi):
        read.append({f for f in before.inputFiles() if "/open/" in f})
        return emit(before, lo, hi)
    job.outputs[output] = watched
    for n in range(4):
        job.step(spark.createDataFrame([make_row(i) for i in range(n * rows, (n + 1) * rows)], FEEDS[feed]), n)
        kept.append(spark.read.parquet(job.path("open", f"batch_id={n}")).count())
        assert all(f"/batch_id={n - 1}/" in f for f in read[-1])
    assert max(kept[1:]) - min(kept[1:]) <= 3 and kept[-1] < rows
    left = glob.glob(job.path("open", "*", "attempt=*").removeprefix("file:"))
    assert sorted(os.path.basename(os.path.dirname(f)) for f in left) == ["batch_id=2", "batch_id=3"]


def test_burst_that_spans_batches(spark):
    """Attacks without a pause, cut at any second, give the bursts of the whole log; logins are made up."""
    rows = [(1, "10.0.0.1", "success" if i == 37 else "fail", i // 2, i) for i in range(120)]
    job = sj.ip_bursts_job(new_run_dir(spark, "test-spanning"))
    for n in range(12):
        job.step(spark.createDataFrame(rows[n * 10 : n * 10 + 10], FEEDS["login_log"]), n)
    job.finish(spark)
    want = logins.ip_fail_bursts(spark.createDataFrame(rows, FEEDS["login_log"]))
    assert rows_of_spark(job.result(spark, "warnings").select(*want.columns)) == rows_of_spark(want)


def messages(spark, rows):
    """Behaviour messages (partition, offset, ts) of a topic, made up for the test."""
    lines = [("user_behavior", p, o, f"1,{o % 3},4,pv,{ts}") for p, o, ts in rows]
    return spark.createDataFrame(lines, "topic string, partition int, offset long, value string")


def test_partitions_in_time_order_give_no_late_line(spark):
    start, jobs = 1_700_000_000, []
    for make in (sj.topic_hot_items_job, sj.topic_events_job):
        job = make(new_run_dir(spark, "test-partitions"))
        for n in range(2):
            rows = [(p, n * 50 + i, start + (n * 50 + i) * 60 + p) for p in range(4) for i in range(50)]
            job.step(messages(spark, rows).withColumn("line_id", F.shiftleft(F.col("partition").cast("long"), 48).bitwiseOR(F.col("offset"))), n)
        job.finish(spark)
        assert job.late_rows(spark).count() == 0
        jobs.append(job)
    totals = sj.topic_event_totals(jobs[1], spark).agg(F.sum("events"), F.sum("late")).first()
    assert tuple(totals) == (400, 0)
    assert jobs[0].result(spark, "ranking").groupBy("window_end").agg(F.sum("views").alias("n")).agg(F.max("n")).first()[0] == 240


def test_topic_totals_over_batches_and_a_restart(spark):
    rng, start = random.Random(2), 1_700_000_000
    offsets, log = Counter(), []
    for i in range(600):
        p = rng.choice([0, 0, 0, 1, 2]) if i < 400 else 3
        log.append((p, offsets[p], start + i * 20 - rng.choice([0, 0, 0, 2, 4, 9000])))
        offsets[p] += 1
    largest, want = {}, {}
    for p, _, ts in log:
        late = ts < largest.get(p, 0) - 3
        largest[p] = max(ts, largest.get(p, 0))
        want.setdefault((ts // 3600 + 1) * 3600, [0, 0])[late] += 1
    run = new_run_dir(spark, "test-totals")
    for n in range(6):
        job = sj.topic_events_job(run)
        job.step(messages(spark, log[n * 100 : n * 100 + 100]), n)
        if n == 3:  # the batch is done again after a failure
            job = sj.topic_events_job(run)
            job.step(messages(spark, log[300:400]), 3)
    got = sj.topic_event_totals(job, spark).select(F.unix_seconds("window_end"), "events", "late").collect()
    assert {r[0]: [r[1], r[2]] for r in got} == want


def test_web_errors_from_text_files(spark, sf_small, tmp_path):
    """Files that arrive one after another, in many blocks, are read in line order."""
    rows = read_table(spark, sf_small, "access_log").orderBy("line_id").collect()
    run, folder = new_run_dir(spark, "test-web-errors"), tmp_path / "logs"
    folder.mkdir()
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        for n in range(3):
            part = rows[n * len(rows) // 3 : (n + 1) * len(rows) // 3]
            (folder / f"{9 - n}.log").write_text("".join(r["line"] + "\n" for r in part), encoding="utf-8", newline="")
            job = sj.web_errors_job(run)
            job.run(read_text_stream(spark, str(folder)), end_of_input=n == 2)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    parsed = parse_access_log(read_table(spark, sf_small, "access_log"), tokens={"status": 8}).rows
    want = weblog.errors_per_minute(nonlate(parsed.withColumn("ts", F.unix_seconds("ts")), 60, "line_id"))
    assert rows_of_spark(job.result(spark, "minutes")) == rows_of_spark(want)
    assert want.agg(F.sum("client_errors") + F.sum("server_errors")).first()[0] > 0


@pytest.mark.parametrize("feed, make_job, output, batch", [
    ("ad_click_log", sj.ad_cap_job, "kept", ads.capped_clicks),
    ("login_log", sj.login_pairs_job, "matches", lambda rows: logins.consecutive_fails(rows, 2)),
])
def test_row_at_the_watermark_in_the_next_batch(spark, feed, make_job, output, batch):
    """A row whose time equals the watermark is accepted, and so must come out; the folder is given by its URI."""
    made = {"user_id": 1, "ad_id": 2, "province": "p", "city": "c", "ip": "10.0.0.1", "status": "fail"}  # made up for the test
    schema, run = FEEDS[feed], new_run_dir(spark, "edge")
    bound = make_job(f"{run}/job").bound_s
    files = [[(1000, 1), (1001 + bound, 2)], [(1001, 3), (1002 + bound, 4)], [(1002, 5), (5000, 6)]]
    job = make_job(f"{run}/job")
    everything = []
    for i, rows in enumerate(files):
        data = [tuple({**made, "ts": ts, "seq": seq}[f.name] for f in schema.fields) for ts, seq in rows]
        everything += data
        spark.createDataFrame(data, schema).coalesce(1).write.mode("append").parquet(f"{run}/feed/{feed}.parquet")
        job.run(read_table_stream(spark, "file://" + f"{run}/feed".removeprefix("file:"), feed, 1), end_of_input=i == 2)
    want = batch(spark.createDataFrame(everything, schema))
    got = job.result(spark, output).select(*want.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_missing_feed_raises(spark):
    with pytest.raises(Exception, match="does not exist"):
        read_table_stream(spark, "file:///no/such/folder", "login_log")
