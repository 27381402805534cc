"""Remove every byte that lies in a string of a given length which also starts anywhere else.

Any two copies of such a string hold the same anchor: the spot where the hash of a short string is smallest within it.
Around each anchor lies an interval of places where the string may begin.  Intervals are widened breadth-first, from the
short string at the anchor to the whole length, and only as long as what is common to all strings of an interval occurs
again: if all that an interval spans is repeated, its strings all are, and if not, it is split.  Equal surroundings are
followed once for all their copies.  Expansion stops at the given length, so no longer match is ever worked out.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm import textscan
from tidemark.llm.storage import in_ranges, materialize, passing_tables

LENGTH = 400
STEP = 23
_CHUNK = 1 << 18
_SPOTS = "row_id long, at long, left int, right int, seed long, around long"
_NEAR = "array<struct<seed: long, around: long, n: long, left: int, bytes: binary>>"


def _anchor(length: int) -> int:
    """Length of the short string at an anchor: long enough that it seldom recurs by chance."""
    return length // 4


def _slide(x: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or largest of the ``width`` values from each place on."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x, done = pick(x[: len(x) - step], x[step:]), done + step
    return x


def anchors(data: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Places that hold the smallest short-string hash of some string of ``length`` within one text; ties all count."""
    ends = np.repeat(at[1:] - 1, np.diff(at))
    places = np.arange(len(data))
    hashes = textscan.range_hashes(data, places, np.minimum(places + _anchor(length), len(data))) >> np.uint64(1)
    width = length - _anchor(length) + 1
    if len(data) < length:
        return places[:0]
    least = _slide(hashes, width, np.minimum)
    fits = places[: len(least)] + length <= ends[: len(least)]
    padded = np.concatenate((np.zeros(width - 1, np.uint64), np.where(fits, least + np.uint64(1), np.uint64(0)), np.zeros(len(data) - len(least), np.uint64)))
    return np.flatnonzero(_slide(padded, width, np.maximum) == hashes + np.uint64(1))


def _find_anchors(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, chunk in textscan.chunks(batch.column(1), _CHUNK):
                data, at = textscan.flat_bytes(chunk)
                p = anchors(data, at, length)
                row = np.searchsorted(at, p, "right") - 1
                left, right = np.minimum(length - _anchor(length), p - at[row]), np.minimum(length, at[row + 1] - 1 - p)
                around = textscan.mix(textscan.range_hashes(data, p - left, p + right) + left.astype(np.uint64))
                seed = textscan.range_hashes(data, p, p + _anchor(length))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(first + row)), pa.array(p - at[row]), pa.array(left.astype(np.int32)), pa.array(right.astype(np.int32)),
                     pa.array(seed.view(np.int64)), pa.array(around.view(np.int64))], ["row_id", "at", "left", "right", "seed", "around"])

    return find


def _surroundings(texts: pa.Array, spots: pa.Array) -> pa.Array:
    """The bytes around each spot of each text."""
    out = []
    for text, own in zip(texts.to_pylist(), spots.to_pylist()):
        raw = text.encode()
        out.append([{**x, "bytes": raw[x["at"] - x["left"] : x["at"] + x["right"]]} for x in own])
    return pa.array(out, pa.list_(pa.struct([("seed", pa.int64()), ("around", pa.int64()), ("n", pa.int64()), ("left", pa.int32()), ("bytes", pa.binary())])))


def _strings(length: int, single: bool):
    """Cut surroundings (around, left, bytes[, part, whole]) into intervals of STEP starts, or one interval into single starts.

    ``core`` is the hash of what all strings of the interval share, ``whole`` of all that they span, ``low`` and ``high``
    are how far before the anchor they start.  Single starts keep the ``whole`` of their interval.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            around, left, raw, *part = (batch.column(i) for i in range(batch.num_columns))
            if not len(around):
                continue
            size = np.array([len(x) for x in raw.to_pylist()])
            data = np.frombuffer(b"".join(raw.to_pylist()), np.uint8)
            left, anchor = left.to_numpy(), np.cumsum(size) - size + left.to_numpy()
            least = np.maximum(0, length - (size - left))
            starts = np.arange(STEP)[None] + STEP * part[0].to_numpy()[:, None] if single else np.arange(0, length - _anchor(length) + 1, STEP)[None].repeat(len(size), 0)
            last = starts if single else np.minimum(starts + STEP - 1, length - _anchor(length))
            low, high = np.maximum(starts, least[:, None]), np.minimum(last, left[:, None])
            own, column = np.nonzero(low <= high)
            low, high, p, first, last = low[own, column], high[own, column], anchor[own], starts[own, column], last[own, column]
            core = textscan.mix(textscan.range_hashes(data, p - first, p - last + length) + first.astype(np.uint64))
            whole = textscan.mix(textscan.range_hashes(data, p - high, p - low + length) + (low * 1000 + high).astype(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [around.take(pa.array(own)), pa.array((first // STEP).astype(np.int32)), pa.array(core.view(np.int64)), part[1].take(pa.array(own)) if single else pa.array(whole),
                 pa.array(low.astype(np.int32)), pa.array(high.astype(np.int32))], ["around", "part", "core", "whole", "low", "high"])

    return cut


def _runs(masks: pa.Array) -> pa.Array:
    """Runs of set bits, over all intervals of each anchor."""
    out = []
    for own in masks.to_pylist():
        bits = bin(sum(x["mask"] << STEP * x["part"] for x in own))[:1:-1]
        out.append([{"low": m.start(), "high": m.end() - 1} for m in re.finditer("1+", bits)])
    return pa.array(out, pa.list_(pa.struct([("low", pa.int32()), ("high", pa.int32())])))


_STRINGS = "around long, part int, core long, whole long, low int, high int"


def _repeated(strings: DataFrame) -> DataFrame:
    """(whole, mask) of the single strings that occur more than once."""
    again = strings.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core")
    return strings.join(again, "core", "left_semi").groupBy("whole").agg(F.bit_or("mask").alias("mask"))


def _repeated_around(near: DataFrame, length: int, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(around, s): how far before its anchor each single surrounding has repeated strings; ``near`` holds all that share a seed with it."""
    with passing_tables(near.sparkSession) as keep_own:
        parts = keep_own(near.select("around", "left", "bytes").mapInArrow(_strings(length, False), _STRINGS))
        groups = keep_own(parts.groupBy("core", "whole").agg(F.count("*").alias("n"), F.min("around").alias("one"), F.first("part").alias("part")))
        open_cores = groups.groupBy("core").agg(F.count("*").alias("wholes")).where("wholes > 1").select("core")
        singles = groups.join(open_cores, "core", "left_semi").select(F.col("one").alias("around"), "part", "whole")
        strings = near.join(singles, "around").select("around", "left", "bytes", "part", "whole").mapInArrow(_strings(length, True), _STRINGS)
        strings = keep_own(strings.select("core", "whole", F.expr(f"shiftleft(1, low - part * {STEP})").alias("mask")))
        # Back to all members: a mask of repeated starts for each interval, then for all surroundings that have it.
        found = _repeated(strings).union(groups.where("n > 1").selectExpr("whole", f"{(1 << STEP) - 1} as mask")).groupBy("whole").agg(F.bit_or("mask").alias("mask"))
        valid = F.expr(f"shiftleft(shiftleft(1, high - low + 1) - 1, low - part * {STEP})")
        masks = parts.join(found, "whole").select("around", F.struct("part", F.col("mask").bitwiseAND(valid).alias("mask")).alias("m"))
        ranges = masks.join(near.where("n = 1").select("around"), "around", "left_semi").groupBy("around").agg(F.collect_list("m").alias("m"))
        return keep(ranges.select("around", F.arrow_udf(_runs, "array<struct<low: int, high: int>>")("m").alias("s")))


def repeated_starts(rows: DataFrame, length: int = LENGTH) -> DataFrame:
    """(row_id, spans): byte ranges of the texts of (row_id, text) that repeated strings of ``length`` cover."""
    spark = rows.sparkSession
    with passing_tables(spark) as keep:
        spots = keep(rows.where(F.octet_length("text") >= length).select("row_id", "text").mapInArrow(_find_anchors(length), _SPOTS))
        # First interval: all strings around an anchor.  Equal surroundings form one class; a seed with several needs a closer look.
        # Any member stands for its class; its columns are all taken from the same row.
        one = [F.first(x).alias(x) for x in ("row_id", "at", "left", "right")]
        classes = keep(spots.groupBy("seed", "around").agg(F.count("*").alias("n"), *one))
        partners = classes.withColumn("classes", F.count("*").over(Window.partitionBy("seed"))).where("classes > 1").drop("classes")
        by_row = partners.groupBy("row_id").agg(F.collect_list(F.struct("seed", "around", "n", "at", "left", "right")).alias("spots"))
        with passing_tables(spark) as keep_near:
            near = keep_near(rows.join(by_row, "row_id").select(F.explode(F.arrow_udf(_surroundings, _NEAR)("text", "spots")).alias("s")).select("s.*"))
            # Equal strings have equal seeds, so all that is cut from one range of seeds can go before the next is looked at.
            ranges = in_ranges(near, "seed", lambda some: _repeated_around(some, length, keep), lambda done: done)
        # Surroundings that occur again are repeated as a whole, which needs no closer look.
        whole = classes.where(F.expr(f"n > 1 and left + right >= {length}")).selectExpr("around", "array(named_struct('low', right, 'high', left)) as s", "true as whole")
        found = spots.select("row_id", "at", "around").join(ranges.select("around", "s", F.lit(False).alias("whole")).union(whole), "around")
        end = lambda s: F.col("at") + F.when(F.col("whole"), s["low"]).otherwise(length - s["low"])
        found = found.select("row_id", F.transform("s", lambda s: F.struct((F.col("at") - s["high"]).alias("start"), end(s).alias("end"))).alias("s"))
        return materialize(found.groupBy("row_id").agg(F.flatten(F.collect_list("s")).alias("spans")))


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, own in zip(texts.to_pylist(), spans.to_pylist()):
        raw = (text or "").encode()
        kept, end, removed, runs = [], 0, 0, 0
        for start, stop in sorted((x["start"], x["end"]) for x in own or ()):
            if start > end or not runs:
                kept.append(raw[end:start])
                runs += 1
                removed -= start
            else:
                removed -= end
            end = max(end, stop)
            removed += end
        kept.append(raw[end:])
        out.append({"n_bytes": len(raw), "n_removed": removed, "n_spans": runs, "kept": b"".join(kept)})
    return pa.array(out, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))


def cut_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans and ``kept``, the remaining UTF-8 bytes.

    Every copy is removed, the first too.  A null text counts as empty; repeated rows are copies of one another.
    """
    rows = materialize(documents.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", "text"))
    spans = repeated_starts(rows, length)
    cut = F.arrow_udf(_cut, "struct<n_bytes: long, n_removed: long, n_spans: long, kept: binary>")
    return rows.join(spans, "row_id", "left").select("doc_id", cut("text", "spans").alias("c")).select("doc_id", "c.*")
