"""Reports over the raw topic table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import event_time, tumbling_end
from tidemark.sources.lines import LAYOUTS, rejection, repaired


def arrival_counts(topic_lines: DataFrame, size_s: int = 60) -> DataFrame:
    """Messages and malformed messages per topic in processing-time windows
    on the broker arrival time.  A message of a topic without a known
    layout counts as malformed."""
    bad = rejection(F.col("topic"), F.col("value")).isNotNull()
    us = size_s * 1_000_000
    end = (F.floor(F.unix_micros("arrived_at") / F.lit(us)).cast("long") + 1) * us
    g = (topic_lines.groupBy(end.alias("we"), "topic")
         .agg(F.count(F.lit(1)).alias("messages"), F.count(F.when(bad, 1)).alias("bad_messages")))
    return g.select(F.timestamp_micros("we").alias("window_end"), "topic", "messages", "bad_messages")


def reject_reasons_hourly(topic_lines: DataFrame) -> DataFrame:
    """Malformed messages per topic, reason and arrival hour, so a producer
    that starts sending bad lines is noticed."""
    reason = rejection(F.col("topic"), F.col("value"))
    us = 3600 * 1_000_000
    end = (F.floor(F.unix_micros("arrived_at") / F.lit(us)).cast("long") + 1) * us
    bad = topic_lines.select(end.alias("we"), "topic", reason.alias("reason")).where(F.col("reason").isNotNull())
    return (bad.groupBy("we", "topic", "reason").agg(F.count(F.lit(1)).alias("messages"))
            .select(F.timestamp_micros("we").alias("window_end"), "topic", "reason", "messages"))


def timed_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid messages (topic, partition, offset, value) with their event time
    and ``source``, the topic partition they came from; and the others with a reason."""
    judged = messages.select("topic", "partition", "offset", "value", rejection(F.col("topic"), F.col("value")).alias("reason"))
    valid = judged.where(F.col("reason").isNull()).select(
        "topic", "offset", F.concat_ws("/", "topic", "partition").alias("source"),
        # The event time is the last field of every layout.
        F.element_at(F.split("value", ",", -1), -1).cast("long").alias("ts"))
    return valid, judged.where(F.col("reason").isNotNull())


def hourly_events(messages: DataFrame, size_s: int = 3600) -> DataFrame:
    """Messages per topic and hour of their event time, those flagged ``late`` apart."""
    g = messages.groupBy("topic", tumbling_end("ts", size_s).alias("we")).agg(
        F.count_if(~F.col("late")).alias("events"), F.count_if("late").alias("late"))
    return g.select("topic", event_time("we").alias("window_end"), "events", "late")


def repair_rejects(topic_lines: DataFrame) -> DataFrame:
    """Lines that don't fit their topic's layout, with what they become by
    repair if that fits: line_id, topic, value, repaired.  Unknown topics are skipped."""
    topic, fixed = F.col("topic"), repaired(F.col("value"))
    bad = topic_lines.where(topic.isin(list(LAYOUTS)) & rejection(topic, F.col("value")).isNotNull()).withColumn("fixed", fixed)
    return bad.select("line_id", "topic", "value", F.when(rejection(topic, F.col("fixed")).isNull(), F.col("fixed")).alias("repaired"))
