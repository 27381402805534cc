"""Message-topic connectors (Apache Kafka through Spark's Kafka source and sink).

The Kafka connector package must be on the classpath of the cluster
(``spark-sql-kafka-0-10``); nothing here needs a client on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Offsets below 2^48 leave 15 bits of a line id for the topic's partition.
OFFSET_BITS = 48


def topic_lines(records: DataFrame) -> DataFrame:
    """Raw lines of a topic's records: line_id, topic, partition, offset,
    value text and the broker arrival time.

    Offsets count within one partition only, so ``line_id`` holds both and is
    unique in the topic.  Only ``offset`` tells which of a partition's lines
    came first, and nothing orders lines of different partitions.
    """
    line_id = F.shiftleft(F.col("partition").cast("long"), OFFSET_BITS).bitwiseOR(F.col("offset"))
    return records.select(line_id.alias("line_id"), "topic", "partition", "offset", F.col("value").cast("string").alias("value"),
                          F.col("timestamp").alias("arrived_at"))


def read_topic(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest",
               extra_options: dict[str, str] | None = None) -> DataFrame:
    """Stream a topic's lines (see :func:`topic_lines`), from the earliest
    offset by default."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    for k, v in (extra_options or {}).items():
        reader = reader.option(k, v)
    return topic_lines(reader.load())


def ordered_messages(lines: DataFrame, partitions: int, value_col: str = "value", order_col: str = "seq") -> DataFrame:
    """Messages (partition, value) without a key, in the order of
    ``order_col``: a topic keeps order only within a partition, so every
    partition gets one range of it, sorted, and is written by one task."""
    ranges = lines.repartitionByRange(partitions, order_col).sortWithinPartitions(order_col)
    return ranges.select(F.spark_partition_id().alias("partition"), F.col(value_col).cast("string").alias("value"))


def publish_lines(lines: DataFrame, servers: str, topic: str, partitions: int, value_col: str = "value",
                  order_col: str = "seq") -> None:
    """Write one message per row to a topic with at least ``partitions``
    partitions, as fast as it accepts them.  With one partition, readers
    see all messages in order; with more, read them one after another."""
    (ordered_messages(lines, partitions, value_col, order_col)
     .write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def labelled(rows: DataFrame, label: str | None) -> DataFrame:
    """Put a constant ``label`` column before the others, if one is given."""
    return rows if label is None else rows.select(F.lit(label).alias("label"), "*")


def print_stream(stream: DataFrame, label: str | None = None, checkpoint_dir: str | None = None):
    """Print a stream's rows to standard output, optionally with a label
    column so several outputs of one job can share a console."""
    writer = labelled(stream, label).writeStream.format("console").option("truncate", "false")
    if checkpoint_dir:
        writer = writer.option("checkpointLocation", checkpoint_dir)
    return writer.start()
