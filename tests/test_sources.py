"""Topic records, ordered publishing, labelled output and text streams, without a broker."""

import os
import tempfile

import pytest

from tidemark.sources.kafka import labelled, ordered_messages, print_stream, publish_lines, topic_lines
from tidemark.sources.tables import read_text_stream


def test_line_ids_are_unique_over_partitions(spark):
    records = spark.sql("""select cast(concat('p', p, 'o', o) as binary) as value, 'login' as topic, cast(p as int) as partition,
                           cast(o as bigint) as offset, timestamp '2024-01-01' as timestamp
                           from (select explode(sequence(0, 3)) as p) lateral view explode(sequence(0, 9)) as o""")
    rows = topic_lines(records).orderBy("line_id").collect()
    assert len({r.line_id for r in rows}) == 40
    assert [r.value for r in rows] == [f"p{p}o{o}" for p in range(4) for o in range(10)]


def test_messages_follow_the_order_column(spark):
    lines = spark.range(5000).selectExpr("(id * 7919) % 5000 as seq").selectExpr("seq", "cast(seq as string) as value").repartition(7)
    parts = {}
    for r in ordered_messages(lines, 4).toLocalIterator():
        parts.setdefault(r.partition, []).append(int(r.value))
    assert set(parts) == {0, 1, 2, 3}
    assert [x for p in sorted(parts) for x in parts[p]] == list(range(5000))


def test_publishing_needs_the_partition_count():
    with pytest.raises(TypeError, match="partitions"):
        publish_lines(None, "host:9092", "topic")


def test_label_column(spark):
    assert labelled(spark.range(1), "warnings").collect()[0].asDict() == {"label": "warnings", "id": 0}
    assert labelled(spark.range(1), None).columns == ["id"]


def test_text_files_as_a_stream(spark):
    folder = tempfile.mkdtemp(prefix="lines-")
    for name, text in (("a.txt", "1,x\n2,y\n"), ("b.txt", "1,x\n")):
        with open(os.path.join(folder, name), "w") as f:
            f.write(text)
    lines = read_text_stream(spark, folder)
    query = lines.writeStream.format("memory").queryName("text_lines").trigger(availableNow=True).start()
    query.awaitTermination()
    rows = spark.table("text_lines").collect()
    assert sorted(r.line for r in rows) == ["1,x", "1,x", "2,y"] and len({r.block for r in rows}) == 2
    printed = print_stream(lines, "lines", tempfile.mkdtemp(prefix="printed-"))
    printed.processAllAvailable()
    assert printed.lastProgress["sink"]["numOutputRows"] == 3
    printed.stop()
