"""Request counts, rankings and request lists per URL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import leaderboard
from tidemark.functions.time import event_time, floor_div, tumbling_end
from tidemark.operators.ranking import top_n
from tidemark.operators.windows import sliding_counts

TEN_MINUTES = 600
TEN_SECONDS = 10
MINUTE = 60


def with_epoch(requests: DataFrame) -> DataFrame:
    return requests.withColumn("ts_s", F.unix_seconds("ts"))


def url_views_sliding(requests: DataFrame, size_s: int = TEN_MINUTES, slide_s: int = TEN_SECONDS,
                      tasks: int | None = None) -> DataFrame:
    """Requests per exact URL in every sliding window: url, window_end, views."""
    counts = sliding_counts(with_epoch(requests).select("url", "ts_s"), "ts_s", ["url"], size_s, slide_s, "views", tasks)
    return counts.select("url", event_time("window_end_s").alias("window_end"), "views")


def errors_per_minute(requests: DataFrame, size_s: int = MINUTE) -> DataFrame:
    """Requests (status, ts in epoch seconds) per minute, and those with a
    three-digit status that begins with 4 or 5 apart."""
    g = requests.groupBy(tumbling_end("ts", size_s).alias("we")).agg(
        F.count(F.lit(1)).alias("requests"),
        *[F.count_if(F.col("status").rlike(rf"^{first}[0-9]{{2}}\z")).alias(name) for first, name in ((4, "client_errors"), (5, "server_errors"))])
    return g.select(event_time("we").alias("window_end"), "requests", "client_errors", "server_errors")


def hot_urls(url_counts: DataFrame, n: int = 5) -> DataFrame:
    """Top ``n`` URLs per window by views descending, then URL by code point."""
    ranked = top_n(url_counts, ["window_end"], [F.col("views").desc(), F.col("url").asc()], n)
    return ranked.select("window_end", F.col("rank").cast("int"), "url", "views")


def url_leaderboard(top: DataFrame) -> DataFrame:
    """Board per window; the header carries the window end in epoch milliseconds."""
    grouped = top.groupBy("window_end").agg(F.array_sort(F.collect_list(F.struct("rank", "url", "views"))).alias("e"))
    header = F.concat(F.lit("window end:"), F.unix_millis("window_end").cast("string"))
    return grouped.select("window_end", leaderboard(header, F.col("e"), "URL", "url").alias("board"))


def url_request_lists(requests: DataFrame, size_s: int = TEN_MINUTES, slide_s: int = TEN_SECONDS) -> DataFrame:
    """Per URL and sliding window, its requests in (ts, line_id) order as one text.

    The text is the URL, a colon, and the requests joined by commas, each
    written as ``ApachelogEvent(ip,user_id,epoch_ms,method,url)``.  Requests
    are first joined per (URL, pane) in order.  Panes then meet in blocks as
    long as one window: each pane lies in windows of at most two blocks, so
    it is shuffled twice at most, and a block's windows are written out where
    its panes are.  A busy URL is spread over its blocks.
    """
    if size_s % slide_s:
        raise ValueError("window size must be a multiple of the slide")
    n = size_s // slide_s
    r = with_epoch(requests)
    item = F.struct(
        F.col("ts_s"), F.col("line_id"),
        F.format_string("ApachelogEvent(%s,%s,%d,%s,%s)", "ip", "user_id", F.unix_millis("ts"), "method", "url")
        .alias("text"))
    panes = r.groupBy("url", floor_div("ts_s", slide_s).alias("pane")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(item)), lambda x: x["text"]), ",").alias("text"),
        F.count(F.lit(1)).alias("n"))
    touched = F.array_distinct(F.array(floor_div(F.col("pane") + 1, n), floor_div(F.col("pane") + n, n)))
    blocks = (panes.select("url", F.explode(touched).alias("block"), F.struct("pane", "text", "n").alias("piece"))
              .groupBy("url", "block").agg(F.array_sort(F.collect_list("piece")).alias("pieces")))
    ends = F.sequence(F.col("block") * n, F.col("block") * n + n - 1)
    windows = blocks.select("url", "pieces", F.explode(ends).alias("end_idx")).select(
        "url", "end_idx", F.filter("pieces", lambda x: (x["pane"] < F.col("end_idx")) & (x["pane"] >= F.col("end_idx") - n))
        .alias("pieces")).where(F.size("pieces") > 0)
    return windows.select(
        "url",
        event_time(F.col("end_idx") * slide_s).alias("window_end"),
        F.aggregate("pieces", F.lit(0).cast("long"), lambda acc, x: acc + x["n"]).alias("n_requests"),
        F.concat(F.col("url"), F.lit(":"), F.array_join(F.transform("pieces", lambda x: x["text"]), ","))
        .alias("requests"))


def url_unique_ips(requests: DataFrame, size_s: int = 3600) -> DataFrame:
    """Requests and distinct client addresses per URL and tumbling window."""
    r = with_epoch(requests)
    return (r.groupBy("url", ((floor_div("ts_s", size_s) + 1) * size_s).alias("we"))
            .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("ip").alias("clients"))
            .select("url", event_time("we").alias("window_end"), "requests", "clients"))
