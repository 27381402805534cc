"""Topic-line and access-log parsing on built odd lines."""

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from tidemark.sources.access_log import parse_access_log
from tidemark.sources.lines import BEHAVIOR_LAYOUT, ORDER_LAYOUT, parse_lines

# Made-up topic messages for the test, including deliberately malformed ones.
BEHAVIOR_LINES = [
    (1, "1,2,3,pv,1732896000"),            # valid
    (2, "1,2,3, PV ,1732896000"),          # valid: text kept as is
    (3, "1,2,3,pv"),                       # too few fields
    (4, "1,2,3,pv,1732896000,x"),          # too many fields
    (5, " 1,2,3,pv,1732896000"),           # space before a number
    (6, "1,2,99999999999,pv,1732896000"),  # category does not fit INT
    (7, "1,2,3,pv,1732896000000"),         # milliseconds: out of range
    (8, "﻿1,2,3,pv,1732896000"),      # byte-order mark
    (9, "1,2,3,pv,1732896000\r"),          # trailing CR
    (10, ""),                              # empty
    (11, "-4,0002,-0,,946684800"),         # signs, leading zeros, empty behaviour, lowest time
    (12, "1,2,3,pv,4102444800"),           # first time out of range
    (13, "99999999999999999999,2,3,pv,1732896000"),  # does not fit BIGINT
    (14, "1,2,3,pv,2024-11-29"),           # date text
]


def test_behavior_lines(spark):
    df = spark.createDataFrame(BEHAVIOR_LINES, "line_id bigint, value string")
    parsed = parse_lines(df, BEHAVIOR_LAYOUT)
    rows = {r.line_id: r for r in parsed.rows.collect()}
    assert sorted(rows) == [1, 2, 11]
    assert rows[2].behavior == " PV "
    assert (rows[11].user_id, rows[11].item_id, rows[11].category_id, rows[11].behavior, rows[11].ts) == (
        -4, 2, 0, "", 946684800)
    rejects = {r.line_id: r.reason for r in parsed.rejects.collect()}
    assert sorted(rejects) == [3, 4, 5, 6, 7, 8, 9, 10, 12, 13, 14]
    assert all(rejects.values())


def test_reject_mode_fails(spark):
    df = spark.createDataFrame(BEHAVIOR_LINES, "line_id bigint, value string")
    with pytest.raises((PySparkException, Py4JJavaError)):
        parse_lines(df, BEHAVIOR_LAYOUT, reject_bad=True).rows.collect()


def test_order_lines_keep_empty_tx(spark):
    df = spark.createDataFrame([(1, "5,create,,1732896000"), (2, "5,pay,abc123xyz,1732896001")],
                               "line_id bigint, value string")
    rows = sorted(parse_lines(df, ORDER_LAYOUT).rows.collect())
    assert rows[0].tx_id == "" and rows[1].tx_id == "abc123xyz"


# Made-up access-log lines for the test, from documentation address ranges.
LOG_LINES = [
    (1, "192.0.2.7 - - 02/01/2024:10:05:03 +0000 GET /item/42 HTTP/1.1 200 5"),
    (2, "192.0.2.7 12 - 02/01/2024:10:05:03 +0800 GET /Item/%E4 HTTP/1.1 200 5"),
    (3, "192.0.2.7  - 02/01/2024:10:05:03 +0000 GET /x HTTP/1.1 200 5"),     # doubled space: empty user token
    (4, "192.0.2.7 - - 31/02/2024:10:05:03 +0000 GET /x HTTP/1.1 200 5"),    # impossible date
    (5, "192.0.2.7 - - 02/01/2024:10:05:03"),                               # cut after the time
    (6, "192.0.2.7 - - 2024-01-02T10:05:03 +0000 GET /x HTTP/1.1 200 5"),    # ISO date
    (7, ""),
    (8, "\t192.0.2.7 - - 02/01/2024:10:05:03 +0000 GET /y?q=1 HTTP/1.1 200 5\r"),
    (9, "192.0.2.7 - - 02/01/20245:10:05:03 +0000 GET /x HTTP/1.1 200 5"),   # five-digit year
    (10, "192.0.2.7 - - 02/01/2024:10:05:03 +0000 GET /ü"),                 # exactly seven tokens
    (11, "192.0.2.7 - -  02/01/2024:10:05:03 +0000 GET /x HTTP/1.1 200 5"),  # doubled space moves the time
]


def test_access_log(spark):
    df = spark.createDataFrame(LOG_LINES, "line_id bigint, line string")
    parsed = parse_access_log(df)
    rows = {r.line_id: r for r in parsed.rows.collect()}
    assert sorted(rows) == [1, 2, 3, 8, 10]
    assert rows[3].user_id == "" and rows[3].url == "/x"
    assert rows[1].url == "/item/42" and rows[1].user_id == "-" and rows[1].method == "GET"
    assert int(rows[1].ts.timestamp()) == 1704189903
    assert rows[2].url == "/Item/%E4" and int(rows[2].ts.timestamp()) == 1704189903
    assert rows[8].ip == "\t192.0.2.7" and rows[8].url == "/y?q=1"
    assert rows[10].url == "/ü"
    assert sorted(r.line_id for r in parsed.rejects.collect()) == [4, 5, 6, 7, 9, 11]


def test_text_lines_feed_the_parser(spark):
    import os
    import tempfile

    from tidemark.sources.tables import read_text_lines

    path = os.path.join(tempfile.mkdtemp(prefix="lines-"), "behavior.csv")
    # Made-up behaviour lines for the test.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("1,2,3,pv,1732896000\n4,5,6,buy,1732896001\nbad line\n")
    lines = read_text_lines(spark, path)
    parsed = parse_lines(lines, BEHAVIOR_LAYOUT)
    assert sorted((r.user_id, r.behavior) for r in parsed.rows.collect()) == [(1, "pv"), (4, "buy")]
    assert parsed.rejects.count() == 1
    ids = [r.line_id for r in lines.orderBy("line_id").collect()]
    assert len(set(ids)) == 3
