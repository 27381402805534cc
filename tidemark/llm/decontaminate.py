"""Find documents that hold benchmark questions, also with other numbers, names or units.

Texts become templates: numbers, names and units turn into typed placeholders.  Windows of template words are joined by
hash with those of the benchmark.  Capitals tell names only in ordinary spelling, so windows with names or units are also
joined as plain lower-case words, which finds questions written in capitals or without any.  Along one alignment of a document with a question, each name or unit of the question must
always stand for the same one in the document; windows where it doesn't are chance.  Equal numbers may become different.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import textscan
from tidemark.llm.storage import materialize

WINDOW = 8
LEAST_WORDS = 13
LEAST_LITERAL = 3
FILTER_BITS = 1 << 24
UNITS = """mm cm m km inch inches foot feet yard yards mile miles mg g kg ton tons ounce ounces pound pounds ml l litre litres
liter liters gallon gallons s sec second seconds minute minutes hour hours day days week weeks month months year years percent
dollar dollars euro euros cent cents usd eur degree degrees celsius fahrenheit watt watts kw volt volts hz mph kmh""".split()
NUMBER, NAME, UNIT = np.uint64(1), np.uint64(2), np.uint64(3)
_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?:;\n\"(")).astype(np.int64)


class Templates(NamedTuple):
    """Template windows of some texts: row, first word, hash, and the values in the window's places (0 for plain words).

    ``spelled`` marks windows whose names and units count as plain words.
    """

    row: np.ndarray
    at: np.ndarray
    hash: np.ndarray
    spelled: np.ndarray
    values: np.ndarray


def _unit_hashes() -> np.ndarray:
    return textscan.scan(pa.array([" ".join(UNITS)], pa.large_string())).hash


def templates(chunk: pa.Array) -> Templates:
    """Canonicalise texts; windows with fewer than LEAST_LITERAL plain words say too little and are left out.

    A word that begins with a digit is a number, a unit follows a number, and a name is capitalised inside a sentence.
    """
    words = textscan.scan(chunk, lower=False)
    if not len(words.row):
        return Templates(words.row, words.row, words.hash, np.zeros(0, bool), np.zeros((0, WINDOW), np.int64))
    plain = textscan.scan(chunk).hash
    first, second = words.data[words.start], words.data[np.minimum(words.start + 1, len(words.data) - 1)]
    number = (first >= 48) & (first <= 57)
    capital = ((first >= 65) & (first <= 90)) | ((first == 0xC3) & (second >= 0x80) & (second <= 0x9E))
    ended = np.concatenate(([0], np.cumsum(_ENDS_SENTENCE[words.data])))
    begins = np.concatenate(([True], (ended[words.start[1:]] > ended[words.end[:-1]]) | (words.row[1:] != words.row[:-1])))
    unit = np.concatenate(([False], number[:-1] & ~begins[1:])) & np.isin(plain, _unit_hashes())
    slot = np.select([number, unit, capital & ~begins], [NUMBER, UNIT, NAME], np.uint64(0))
    typed = _cut(words.row, plain, slot)
    spelled = _cut(words.row, plain, np.where(slot == NUMBER, slot, np.uint64(0)))
    index = np.minimum(spelled.at[:, None] + np.arange(WINDOW), len(slot) - 1)
    differs = ((slot[index] > NUMBER) & (words.row[index] == spelled.row[:, None])).any(1)
    spelled = Templates(*(x[differs] for x in spelled))._replace(spelled=np.ones(differs.sum(), bool))
    found = Templates(*(np.concatenate(x) for x in zip(typed, spelled)))
    return found._replace(at=found.at - np.searchsorted(words.row, found.row))


def _cut(rows: np.ndarray, plain: np.ndarray, slot: np.ndarray) -> Templates:
    """The windows over all texts' words, where ``slot`` gives the kind of placeholder or 0; ``at`` counts from the first text."""
    at, hashes = textscan.windows(rows, np.where(slot > 0, textscan.mix(slot), plain), WINDOW)
    index = at[:, None] + np.arange(WINDOW)
    inside = index < len(slot)
    index = np.minimum(index, len(slot) - 1)
    inside &= rows[index] == rows[at][:, None]
    said = (inside & (slot[index] == 0)).sum(1) >= LEAST_LITERAL
    at, index, inside = at[said], index[said], inside[said]
    # The lowest bit tells numbers from the other values.
    values = np.where(inside & (slot[index] > 0), (plain[index] | np.uint64(1)) ^ (slot[index] != NUMBER).astype(np.uint64), np.uint64(0)).view(np.int64)
    return Templates(rows[at], at, hashes[said], np.zeros(len(at), bool), values)


def _windows(rows: DataFrame, known: np.ndarray | None = None) -> DataFrame:
    """(id, at, window, spelled, vals) of rows (id, text); with ``known``, a bitmap, only windows that the benchmark may have."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, chunk in textscan.chunks(batch.column(1)):
                found = templates(chunk)
                if known is not None:
                    place = found.hash % np.uint64(FILTER_BITS)
                    found = Templates(*(x[(known[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1] for x in found))
                values = pa.ListArray.from_arrays(pa.array(np.arange(0, found.values.size + 1, WINDOW, dtype=np.int32)), pa.array(found.values.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(first + found.row)), pa.array(found.at), pa.array(found.hash.view(np.int64)), pa.array(found.spelled), values],
                    ["id", "at", "window", "spelled", "vals"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.select("id", "text").mapInArrow(cut, f"id {kind}, at long, window long, spelled boolean, vals array<long>")


def _key() -> Column:
    """Texts are told apart by their hash: what a text holds doesn't depend on its row."""
    return F.xxhash64("text", F.length("text"))


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(key, item_id, n_windows, share, same_values) for texts that hold LEAST_WORDS words of a question.

    ``share`` is the part of the question's windows found; ``same_values`` tells a literal copy from a re-parameterised one.
    """
    items = materialize(_windows(benchmark.where("item_id is not null").selectExpr("item_id as id", "text").distinct()))
    # A bitmap of fixed size tells which windows can match at all; the join that follows is exact.
    bits = items.selectExpr(f"shiftrightunsigned(window, 0) & {FILTER_BITS - 1} as bit").distinct().toPandas()["bit"].to_numpy(np.int64)
    flags = np.zeros(FILTER_BITS, bool)
    flags[bits] = True
    windows = _windows(documents.select(_key().alias("id"), "text"), np.packbits(flags, bitorder="little"))
    of = items.selectExpr("window", "id as item_id", "at as item_at", "spelled as item_spelled", "vals as item_values")
    pairs = F.filter(F.arrays_zip(F.col("item_values").alias("a"), F.col("vals").alias("b")), lambda x: x["a"] != 0)
    hits = materialize(windows.join(of, "window").select("item_id", "item_at", "item_spelled", F.col("id").alias("key"), (F.col("at") - F.col("item_at")).alias("shift"), pairs.alias("pairs")).distinct())

    by = ["key", "item_id", "shift"]
    fixed = hits.select(*by, F.explode("pairs").alias("p")).where("p.a & 1 = 0").groupBy(*by, "p.a").agg(F.min("p.b").alias("low"), F.max("p.b").alias("high"))
    torn = fixed.where("low <> high").groupBy(by).agg(F.collect_set("a").alias("torn"))
    fits = hits.join(torn, by, "left").withColumn("fits", F.col("torn").isNull() | ~F.exists("pairs", lambda p: F.array_contains("torn", p["a"])))
    # A place of the question is unchanged if any of its windows there has the question's own values.
    places = fits.groupBy("key", "item_id", "item_at").agg(
        F.bool_or("fits").alias("fits"), F.bool_or(F.col("fits") & ~F.col("item_spelled")).alias("typed"),
        F.bool_or(F.forall("pairs", lambda p: p["a"] == p["b"])).alias("same"))
    # Typed windows with few plain words are left out, so a short question may have fewer of them than spelled ones.
    size = items.groupBy(F.col("id").alias("item_id")).agg(
        F.count_distinct("at").alias("size"), F.count_distinct(F.when(~F.col("spelled"), F.col("at"))).alias("n_typed"))
    found = places.groupBy("key", "item_id").agg(F.count_if("fits").alias("n_windows"), F.count_if("typed").alias("typed"), F.bool_and("same").alias("same_values"))
    least = F.lit(LEAST_WORDS - WINDOW + 1)
    enough = (F.col("n_windows") >= F.least(least, "size")) | ((F.col("typed") > 0) & (F.col("typed") >= F.least(least, "n_typed")))
    return found.join(size, "item_id").where(enough).select(
        "key", "item_id", "n_windows", (F.col("n_windows") / F.col("size")).alias("share"), "same_values")


def leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, n_windows, share, same_values) of every document row that holds a benchmark question.

    Null and empty texts hold none; repeated document rows are reported as often as they occur.
    """
    return documents.select("doc_id", _key().alias("key")).join(find_leaks(documents, benchmark), "key").drop("key")


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark question."""
    leaking = find_leaks(documents, benchmark).select(F.col("key").alias("leaking key")).distinct()
    return documents.join(leaking, _key() == F.col("leaking key"), "left_anti")
