"""Order-insensitive comparison of Spark results with DuckDB results."""

import datetime as dt
import math
import os

import duckdb

FEEDS = ["user_behavior", "access_log", "market_log", "ad_click_log", "login_log", "order_log", "pay_receipts",
         "topic_lines", "province_cities"]


def duck(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEEDS:
        path = os.path.join(base_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (1, v.isoformat())
    if isinstance(v, dt.date):
        return (1, v.isoformat())
    if isinstance(v, float):
        return (1, f"{v:.9g}") if not math.isnan(v) else (1, "nan")
    if hasattr(v, "item"):
        return _norm(v.item())
    return (1, str(v))


def rows_of_spark(df):
    return sorted(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_sql(con, sql):
    return sorted(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def assert_same(spark_df, con, sql, cols=None):
    got = rows_of_spark(spark_df if cols is None else spark_df.select(*cols))
    want = rows_of_sql(con, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
