"""Streaming jobs of the shop's feeds.

Each job is an :class:`EventTimeJob` (exact lateness bound, idempotent
micro-batches, checkpointed restart) whose outputs are the batch operators
applied to the new rows and those that are still open.  ``run_*`` functions consume a feed
folder to its end inside a fresh job folder below ``spark.checkpoint.dir``
and return the final table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import LOCAL_OFFSET_S, SECONDS_PER_DAY, event_time, floor_div, tumbling_end
from tidemark.operators import ads, logins, orders, topics, traffic, trending, weblog
from tidemark.operators.market import kept_events
from tidemark.operators.ranking import top_n
from tidemark.session import new_run_dir
from tidemark.sources.access_log import parse_access_log
from tidemark.sources.lines import parse_topic
from tidemark.sources.tables import number_lines, read_table_stream, read_text_stream
from tidemark.streaming.incremental import EventTimeJob, between

BEHAVIOR_BOUND_S = 3
LOG_BOUND_S = 60
ORDER_BOUND_S = 0


def _day_start(v: int) -> int:
    """Start (epoch s) of the UTC+8 day holding second ``v``."""
    return ((v + LOCAL_OFFSET_S) // SECONDS_PER_DAY) * SECONDS_PER_DAY - LOCAL_OFFSET_S


def closed_windows(df: DataFrame, lo: int | None, hi: int | None, col: str = "window_end") -> DataFrame:
    """Rows of windows that closed between watermarks: end in ``(lo, hi]``."""
    return df.withColumn("_we", F.unix_seconds(col)).where(between("_we", lo, hi)).drop("_we")


# -- trending items --------------------------------------------------------------

def _hot_items_emit(rows: DataFrame, lo, hi) -> DataFrame:
    return closed_windows(trending.hot_items(rows), lo, hi)


def _recent_views(rows: DataFrame, watermark: int) -> DataFrame:
    return rows.where((F.col("behavior") == trending.VIEW) & (F.col("ts") > watermark - trending.HOUR))


def hot_items_job(job_dir: str) -> EventTimeJob:
    """Top 5 items per sliding hour; each window's ranking is appended once it closes."""
    return EventTimeJob(job_dir, {"ranking": _hot_items_emit}, BEHAVIOR_BOUND_S, _recent_views,
                        prepare=lambda b: (b.select("item_id", "behavior", "ts", "seq"), None))


def topic_hot_items_job(job_dir: str) -> EventTimeJob:
    """The trending-items job fed by raw behaviour lines of the topic; lines
    that do not parse go to ``rejects`` and are never counted.

    Lines read from a topic carry their partition and offset, and lateness is
    judged within the partition.  Other lines are in the order of ``line_id``.
    """
    def prepare(batch: DataFrame):
        if "offset" not in batch.columns:
            batch = batch.withColumn("partition", F.lit(0)).withColumn("offset", F.col("line_id"))
        parsed = parse_topic(batch, "user_behavior", keep=("partition", "offset"))
        return parsed.rows.select("item_id", "behavior", "ts", "partition", "offset"), parsed.rejects
    return EventTimeJob(job_dir, {"ranking": _hot_items_emit}, BEHAVIOR_BOUND_S, _recent_views, order_col="offset",
                        clock_col="partition", prepare=prepare)


def topic_events_job(job_dir: str) -> EventTimeJob:
    """Hourly event totals of all topics, with the late ones counted apart.

    Each micro-batch adds its own counts per topic and hour, since messages
    may be as late as they like; :func:`topic_event_totals` sums them up.
    Only the clock of each topic partition is carried on.
    """
    def counts(_, rows: DataFrame):
        return {"counts": topics.hourly_events(rows)}
    bound = F.when(F.col("topic") == "order", ORDER_BOUND_S).otherwise(BEHAVIOR_BOUND_S)
    return EventTimeJob(job_dir, {}, bound, order_col="offset", clock_col="source", prepare=topics.timed_messages, on_batch=counts)


def topic_event_totals(job: EventTimeJob, spark: SparkSession) -> DataFrame:
    """The totals so far of a job made by :func:`topic_events_job`."""
    return job.result(spark, "counts").groupBy("topic", "window_end").agg(F.sum("events").alias("events"), F.sum("late").alias("late"))


def page_views_job(job_dir: str) -> EventTimeJob:
    """One merged total of behaviour rows per closed hour."""
    return EventTimeJob(job_dir, {"totals": lambda rows, lo, hi: closed_windows(traffic.page_views(rows), lo, hi)}, BEHAVIOR_BOUND_S,
                        lambda rows, watermark: rows.where(traffic.hour_end("ts") > watermark),
                        prepare=lambda b: (b.select("behavior", "ts", "seq"), None))


def visitors_upsert_job(job_dir: str) -> EventTimeJob:
    """Hourly bitmap visitor counts, upserted after every micro-batch.

    After each micro-batch the windows it touched are recounted and written
    as updates; the current table is the latest update per window end.  One
    view per user is kept of each hour that can still change.
    """
    def on_batch(before: DataFrame | None, rows: DataFrame):
        views = rows.where(~F.col("late") & (F.col("behavior") == trending.VIEW)).drop("late").withColumn("we", traffic.hour_end("ts"))
        touched = views.select("we").distinct()
        if before is not None:
            views = views.unionByName(before.withColumn("we", traffic.hour_end("ts")).join(touched, "we", "left_semi"))
        return {"updates": traffic.unique_visitors_bitmap(views.drop("we"))}

    def still_open(rows: DataFrame, watermark: int) -> DataFrame:
        views = rows.where(F.col("behavior") == trending.VIEW).withColumn("we", traffic.hour_end("ts"))
        return views.where(F.col("we") > watermark).dropDuplicates(["user_id", "we"]).drop("we")
    return EventTimeJob(job_dir, {}, BEHAVIOR_BOUND_S, still_open, on_batch=on_batch,
                        prepare=lambda b: (b.select("user_id", "behavior", "ts", "seq"), None))


def latest_per_key(updates: DataFrame, keys: list[str], value_cols: list[str], version: str = "step") -> DataFrame:
    """The current table of an update log: the latest row per key."""
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), F.col(version)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def sql_top5(rows: DataFrame) -> DataFrame:
    """Row numbers 1-5 of items per hopping hour window over all behaviours."""
    ranked = top_n(trending.hopping_counts(rows), ["window_end"], [F.col("cnt").desc(), F.col("item_id").asc()], 5, "row_num")
    return ranked.select("item_id", "window_end", F.col("row_num").cast("int").alias("row_num"))


def changelog_job(job_dir: str) -> EventTimeJob:
    """Additions and retractions that keep a live top 5 per hopping window.

    After each micro-batch the windows it touched are ranked twice, over the
    rows accepted before it and over the rows accepted up to it; rows only
    in the old ranking are retracted and rows only in the new one added.
    Replaying the log in step order rebuilds the current ranking.
    """
    cols = ["item_id", "window_end", "row_num"]

    def on_batch(before: DataFrame | None, rows: DataFrame):
        fresh = rows.where(~F.col("late")).drop("late")
        new = sql_top5(fresh if before is None else fresh.unionByName(before))
        if before is None:
            return {"changes": new.select(F.lit(True).alias("is_add"), *cols)}
        ends = trending.hopping_counts(fresh).select("window_end").distinct()
        old, new = (x.join(ends, "window_end", "left_semi").select(*cols) for x in (sql_top5(before), new))
        return {"changes": old.exceptAll(new).select(F.lit(False).alias("is_add"), *cols).unionByName(
            new.exceptAll(old).select(F.lit(True).alias("is_add"), *cols))}
    return EventTimeJob(job_dir, {}, BEHAVIOR_BOUND_S, lambda rows, watermark: rows.where(F.col("ts") > watermark - trending.HOUR),
                        on_batch=on_batch, prepare=lambda b: (b.select("item_id", "ts", "seq"), None))


def apply_changelog(changes: DataFrame) -> DataFrame:
    """The ranking a changelog leads to: rows added more often than retracted."""
    net = changes.groupBy("item_id", "window_end", "row_num").agg(
        F.sum(F.when(F.col("is_add"), 1).otherwise(-1)).alias("n"))
    return net.where(F.col("n") > 0).select("item_id", "window_end", "row_num")


# -- web logs ----------------------------------------------------------------------

def url_views_job(job_dir: str) -> EventTimeJob:
    """Per-URL counts over ten-minute windows sliding by ten seconds, one-minute bound."""
    def prepare(batch: DataFrame):
        parsed = parse_access_log(batch)
        return parsed.rows.select("line_id", "url", "ts", F.unix_seconds("ts").alias("ts_s")), parsed.rejects

    def emit(rows, lo, hi):
        return closed_windows(weblog.url_views_sliding(rows), lo, hi).select("url", "window_end", "views")
    return EventTimeJob(job_dir, {"counts": emit}, LOG_BOUND_S, lambda rows, watermark: rows.where(F.col("ts_s") > watermark - weblog.TEN_MINUTES),
                        ts_col="ts_s", order_col="line_id", prepare=prepare)


def web_errors_job(job_dir: str) -> EventTimeJob:
    """Requests and failed ones per closed minute, from a stream of log files
    as :func:`read_text_stream` gives it; unreadable lines go to ``rejects``."""
    def prepare(batch: DataFrame):
        parsed = parse_access_log(number_lines(batch), tokens={"status": 8})
        return parsed.rows.select("line_id", "status", F.unix_seconds("ts").alias("ts")), parsed.rejects

    def emit(rows, lo, hi):
        return closed_windows(weblog.errors_per_minute(rows), lo, hi)
    return EventTimeJob(job_dir, {"minutes": emit}, LOG_BOUND_S, lambda rows, watermark: rows.where(tumbling_end("ts", weblog.MINUTE) > watermark),
                        order_col="line_id", prepare=prepare)


# -- ad clicks ---------------------------------------------------------------------

def _cap_warnings(rows: DataFrame, lo, hi) -> DataFrame:
    return ads.blacklist_warnings(rows).where(between("ts", lo, hi, lo_open=False, hi_closed=False))


def _clicks_since(rows: DataFrame, start: int) -> DataFrame:
    """The clicks since ``start`` that can count in a pair's day: no later one moves another back below the cap."""
    ranked = ads.ranked_clicks(rows.where(F.col("ts") >= start))
    return ranked.where(F.col("click_no") <= ads.CAP + 1).select(*rows.columns)


def ad_cap_job(job_dir: str) -> EventTimeJob:
    """Daily click cap: kept clicks as they become final, warnings aside.

    A click is final once the watermark has passed its time, since one with
    the watermark's own time may still arrive and be accepted.  Each pair's
    first clicks of the day are kept until the day is over.
    """
    def kept(rows, lo, hi):
        return ads.capped_clicks(rows).where(between("ts", lo, hi, lo_open=False, hi_closed=False))
    return EventTimeJob(job_dir, {"kept": kept, "warnings": _cap_warnings}, BEHAVIOR_BOUND_S,
                        lambda rows, watermark: _clicks_since(rows, _day_start(watermark)))


def ad_province_job(job_dir: str) -> EventTimeJob:
    """Cap, warnings and one-day sliding province counts of closed windows."""
    def counts(rows, lo, hi):
        return ads.province_counts(ads.capped_clicks(rows), lo_s=None if lo is None else F.lit(lo),
                                   hi_s=None if hi is None else F.lit(hi))
    return EventTimeJob(job_dir, {"counts": counts, "warnings": _cap_warnings}, BEHAVIOR_BOUND_S,
                        lambda rows, watermark: _clicks_since(rows, _day_start(watermark - ads.DAY + 1)))


# -- logins ------------------------------------------------------------------------

def _bursts_job(job_dir: str, key: str, detect) -> EventTimeJob:
    """Bursts of ``detect``, each written once when the watermark passes its
    deadline.  Only the rows of bursts that aren't over are kept."""
    def emit(rows, lo, hi):
        found = detect(rows).withColumn("_d", F.col("first_ts") + logins.HORIZON_S)
        return found.where(between("_d", lo, hi, lo_open=False, hi_closed=False)).drop("_d")

    def still_open(rows: DataFrame, watermark: int) -> DataFrame:
        return logins.open_burst_rows(rows, key, watermark).unionByName(rows.where(F.col("ts") >= watermark))
    columns = [key, *({"user_id"} - {key}), "status", "ts", "seq"]
    return EventTimeJob(job_dir, {"warnings": emit}, BEHAVIOR_BOUND_S, still_open, prepare=lambda b: (b.select(*columns), None))


def login_bursts_job(job_dir: str) -> EventTimeJob:
    """Burst warnings per user."""
    return _bursts_job(job_dir, "user_id", logins.user_fail_bursts)


def ip_bursts_job(job_dir: str) -> EventTimeJob:
    """Burst warnings per client address."""
    return _bursts_job(job_dir, "ip", logins.ip_fail_bursts)


def login_pairs_job(job_dir: str) -> EventTimeJob:
    """Adjacent failed-login pairs, each written once its second row is final."""
    def emit(rows, lo, hi):
        return logins.consecutive_fails(rows, 2).where(between("last_ts", lo, hi, lo_open=False, hi_closed=False))
    return EventTimeJob(job_dir, {"matches": emit}, BEHAVIOR_BOUND_S, lambda rows, watermark: rows.where(F.col("ts") >= watermark - logins.HORIZON_S))


# -- orders ------------------------------------------------------------------------

def _with_waiting(rows: DataFrame, waiting: DataFrame, watermark: int) -> DataFrame:
    """The creates that are ``waiting`` (order_id, ts, seq) from before the watermark, and all rows since."""
    waiting = waiting.where(F.col("ts") < watermark).withColumn("event_type", F.lit(orders.CREATE))
    return waiting.select(*rows.columns).unionByName(rows.where(F.col("ts") >= watermark))


def _order_rows(batch: DataFrame):
    return batch.select("order_id", "event_type", "ts", "seq"), None


def order_timeouts_job(job_dir: str, timeout_s: int = orders.TIMEOUT_S) -> EventTimeJob:
    """Unpaid-order alerts: a create's alert is written once the watermark
    passes its deadline without a pay.  A create is kept until then or until it is paid."""
    def emit(rows, lo, hi):
        t = orders.unpaid_timeouts(rows, timeout_s).withColumn("_d", F.col("create_ts") + timeout_s)
        return t.where(between("_d", lo, hi, lo_open=False, hi_closed=False)).drop("_d")

    def still_open(rows: DataFrame, watermark: int) -> DataFrame:
        unpaid = orders.unpaid_timeouts(rows, timeout_s).where(F.col("create_ts") + timeout_s >= watermark)
        return _with_waiting(rows, unpaid.select("order_id", F.col("create_ts").alias("ts"), F.lit(None).cast("long").alias("seq")), watermark)
    return EventTimeJob(job_dir, {"alerts": emit}, ORDER_BOUND_S, still_open, prepare=_order_rows)


def order_outcomes_job(job_dir: str, timeout_s: int = orders.TIMEOUT_S) -> EventTimeJob:
    """Success (main output) or time-out (side output) of every create row,
    written once the watermark passes its pay or its deadline."""
    decided = F.coalesce(F.col("pay_ts") + 1, F.col("create_ts") + timeout_s)

    def judged(result: str):
        def emit(rows, lo, hi):
            o = orders.pay_outcomes(rows, timeout_s).where(F.col("result") == result).withColumn("_d", decided)
            return o.where(between("_d", lo, hi)).drop("_d")
        return emit

    def still_open(rows: DataFrame, watermark: int) -> DataFrame:
        undecided = orders.pay_outcomes(rows, timeout_s).where(decided > watermark)
        return _with_waiting(rows, undecided.select("order_id", F.col("create_ts").alias("ts"), F.col("create_seq").alias("seq")), watermark)
    return EventTimeJob(job_dir, {r: judged(r) for r in ("success", "timeout")}, ORDER_BOUND_S, still_open, prepare=_order_rows)


# -- runs over a feed folder -----------------------------------------------------------

def _run(spark: SparkSession, job: EventTimeJob, base_dir: str, feed: str, max_files: int | None) -> EventTimeJob:
    job.run(read_table_stream(spark, base_dir, feed, max_files), end_of_input=True)
    return job


def hot_items_stream(spark: SparkSession, base_dir: str, max_files: int | None = None) -> DataFrame:
    job = _run(spark, hot_items_job(new_run_dir(spark, "hot_items_stream")), base_dir, "user_behavior", max_files)
    return job.result(spark, "ranking")


def hot_items_topic_stream(spark: SparkSession, base_dir: str, max_files: int | None = None) -> DataFrame:
    job = _run(spark, topic_hot_items_job(new_run_dir(spark, "hot_items_topic_stream")), base_dir, "topic_lines",
               max_files)
    return job.result(spark, "ranking")


def topic_events_stream(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """Hourly totals of a stream of topic messages (topic, partition, offset, value)."""
    job = topic_events_job(new_run_dir(spark, "topic_events_stream"))
    job.run(messages)
    return topic_event_totals(job, spark)


def web_errors_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Failed requests per minute of the access-log files in ``folder``."""
    job = web_errors_job(new_run_dir(spark, "web_errors_stream"))
    job.run(read_text_stream(spark, folder), end_of_input=True)
    return job.result(spark, "minutes")


def page_views_stream(spark: SparkSession, base_dir: str, max_files: int | None = None) -> DataFrame:
    job = _run(spark, page_views_job(new_run_dir(spark, "page_views_stream")), base_dir, "user_behavior", max_files)
    return job.result(spark, "totals")


def unique_visitors_stream_upsert(spark: SparkSession, base_dir: str, max_files: int | None = None) -> DataFrame:
    job = _run(spark, visitors_upsert_job(new_run_dir(spark, "unique_visitors_stream_upsert")), base_dir,
               "user_behavior", max_files)
    return latest_per_key(job.log(spark, "updates"), ["window_end"], ["visitors"])


def hot_items_changelog(spark: SparkSession, base_dir: str, max_files: int | None = None) -> DataFrame:
    """Changelog rows: step (micro-batch), is_add, item_id, window_end, row_num."""
    job = _run(spark, changelog_job(new_run_dir(spark, "hot_items_changelog")), base_dir, "user_behavior", max_files)
    return job.log(spark, "changes").select("step", "is_add", "item_id", "window_end", "row_num")


def url_views_stream(spark: SparkSession, base_dir: str, max_files: int | None = None) -> DataFrame:
    job = _run(spark, url_views_job(new_run_dir(spark, "url_views_stream")), base_dir, "access_log", max_files)
    return job.result(spark, "counts")


def ad_clicks_capped_stream(spark: SparkSession, base_dir: str, max_files: int | None = None) -> DataFrame:
    job = _run(spark, ad_cap_job(new_run_dir(spark, "ad_clicks_capped_stream")), base_dir, "ad_click_log", max_files)
    return job.result(spark, "kept")


def ad_province_stream(spark: SparkSession, base_dir: str, max_files: int | None = None) -> DataFrame:
    job = _run(spark, ad_province_job(new_run_dir(spark, "ad_province_stream")), base_dir, "ad_click_log", max_files)
    return job.result(spark, "counts")


def login_fail_bursts_stream(spark: SparkSession, base_dir: str, max_files: int | None = None) -> DataFrame:
    job = _run(spark, login_bursts_job(new_run_dir(spark, "login_fail_bursts_stream")), base_dir, "login_log",
               max_files)
    return job.result(spark, "warnings")


def login_fail_bursts_by_ip_stream(spark: SparkSession, base_dir: str, max_files: int | None = None) -> DataFrame:
    job = _run(spark, ip_bursts_job(new_run_dir(spark, "login_fail_bursts_by_ip_stream")), base_dir, "login_log",
               max_files)
    return job.result(spark, "warnings")


def login_fail_pairs_stream(spark: SparkSession, base_dir: str, max_files: int | None = None) -> DataFrame:
    job = _run(spark, login_pairs_job(new_run_dir(spark, "login_fail_pairs_stream")), base_dir, "login_log", max_files)
    return job.result(spark, "matches")


def order_timeouts_stream(spark: SparkSession, base_dir: str, max_files: int | None = None) -> DataFrame:
    job = _run(spark, order_timeouts_job(new_run_dir(spark, "order_timeouts_stream")), base_dir, "order_log",
               max_files)
    return job.result(spark, "alerts")


def order_outcomes_stream(spark: SparkSession, base_dir: str, max_files: int | None = None) -> DataFrame:
    job = _run(spark, order_outcomes_job(new_run_dir(spark, "order_outcomes_stream")), base_dir, "order_log",
               max_files)
    return job.result(spark, "success").unionByName(job.result(spark, "timeout"))


# -- jobs on Spark's own streaming state ---------------------------------------------------

def land_topic(spark: SparkSession, stream: DataFrame, table_dir: str, checkpoint_dir: str) -> None:
    """Append every message of ``stream`` to a Parquet table exactly once.

    The file sink records each committed micro-batch in its own log next to
    the checkpoint, so a restart resumes after the last committed offsets
    and a replayed batch is never written twice.
    """
    q = (stream.select("line_id", "topic", "value", "arrived_at").writeStream.format("parquet")
         .option("path", table_dir).option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def topic_ingest_landing(spark: SparkSession, base_dir: str, max_files: int | None = None) -> DataFrame:
    run = new_run_dir(spark, "topic_ingest_landing")
    land_topic(spark, read_table_stream(spark, base_dir, "topic_lines", max_files), f"{run}/table", f"{run}/_checkpoint")
    return spark.read.parquet(f"{run}/table")


def market_totals_updates(stream: DataFrame, job_dir: str):
    """Daily totals per behaviour and channel in Spark's streaming state,
    in update mode: each micro-batch appends the totals it changed to an
    update log; the current table is the latest update per key."""
    kept = kept_events(stream)
    agg = kept.groupBy(floor_div("ts_ms", 86_400_000).alias("d"), "behavior", "channel").agg(
        F.count(F.lit(1)).alias("count"))

    attempt = "a" + uuid.uuid4().hex[:12]

    def write(df: DataFrame, batch_id: int) -> None:
        # A replayed micro-batch is written again under this run's attempt with
        # the same totals; the latest row per key is the same either way.
        df.select(event_time(F.col("d") * 86400).alias("window_start"),
                  event_time((F.col("d") + 1) * 86400).alias("window_end"), "behavior", "channel", "count") \
            .write.mode("overwrite").parquet(f"{job_dir}/updates/step={batch_id:012d}/attempt={attempt}")
    return (agg.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", f"{job_dir}/_checkpoint"))


def market_channel_stream_updates(spark: SparkSession, base_dir: str, max_files: int | None = None) -> DataFrame:
    run = new_run_dir(spark, "market_channel_stream_updates")
    q = market_totals_updates(read_table_stream(spark, base_dir, "market_log", max_files), run).trigger(
        availableNow=True).start()
    q.awaitTermination()
    updates = spark.read.parquet(f"{run}/updates").drop("attempt")
    return latest_per_key(updates, ["window_start", "window_end", "behavior", "channel"], ["count"])

