"""Delete repeated runs of lines, keeping the first copy of each.

Every document is a sequence of line ids, and every line starts a suffix.  Prefix doubling names each suffix by its
first 1, 2, 4, ... lines, from the names of two shorter prefixes.  Suffixes that share the name of ``min_lines`` lines
form one interval of the suffix array, whose common prefix is at least that long; all but the first suffix of an
interval begin a later copy.  Copies that touch or overlap join into the maximal repeated run.  A line of MIN_BYTES says
enough to be a run by itself, whatever its neighbours; shorter ones, such as a bracket or a "Yes.", repeat by chance.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import keyed, materialize

MIN_LINES = 2
MIN_BYTES = 20


def _doubled(names: Column, step: int) -> Column:
    """Name longer prefixes: each from its own name and that of the suffix ``step`` lines on."""
    return F.when(F.size(names) > step, F.zip_with(
        F.slice(names, F.lit(1), F.size(names) - step), F.slice(names, F.lit(step + 1), F.size(names) - step),
        lambda a, b: F.struct(a["first"].alias("first"), b["last"].alias("last"), (a["long"] & b["long"]).alias("long"), F.xxhash64(a["name"], b["name"]).alias("name"))))


def suffixes(rows: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """(row_id, first, last, name) of every long line and every run of ``min_lines`` lines that aren't all long.

    Blank lines belong to no run but may lie inside.
    """
    lines = F.split(F.col("doc.text"), "\n")
    names = F.filter(F.transform(lines, lambda line, i: F.struct(
        i.alias("first"), i.alias("last"), (F.octet_length(F.trim(line)) >= MIN_BYTES).alias("long"), F.when(F.trim(line) != "", F.xxhash64(F.trim(line))).alias("name"))), lambda x: x["name"].isNotNull())
    table, length = rows.select("row_id", names.alias("names")).select("row_id", "names", F.filter("names", lambda x: x["long"]).alias("alone")), 1
    while length < min_lines:
        step = min(length, min_lines - length)
        table, length = table.select("row_id", _doubled(F.col("names"), step).alias("names"), "alone"), length + step
    mixed = F.filter("names", lambda x: ~x["long"])
    runs = F.when(F.col("names").isNull(), F.col("alone")).otherwise(F.concat("alone", mixed))
    return table.select("row_id", F.inline(runs)).drop("long")


def later_copies(rows: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """(row_id, runs): the first and last line of every run that also begins earlier in the table."""
    starts = suffixes(rows, min_lines)
    intervals = starts.groupBy("name").agg(F.count("*").alias("n"), F.min(F.struct("row_id", "first")).alias("origin")).where("n > 1")
    later = starts.join(intervals, "name").where(F.struct("row_id", "first") > F.col("origin"))
    return later.groupBy("row_id").agg(F.collect_list(F.struct("first", "last")).alias("runs"))


def _without(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """Cut runs of lines out of the texts that have any."""
    out = []
    for text, spans in zip(texts, runs):
        gone = {i for x in spans.as_py() or () for i in range(x["first"], x["last"] + 1)}
        kept = "\n".join(x for i, x in enumerate(text.as_py().split("\n")) if i not in gone) if gone else None
        out.append({"text": kept, "n_removed": len(gone)})
    return pa.array(out, pa.struct([("text", pa.string()), ("n_removed", pa.int32())]))


def dedup_lines(documents: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """Return all documents with the later copies of repeated runs cut out of ``text``, and ``n_removed``, the lines cut.

    Lines are equal if they agree without surrounding spaces.  A document may end up empty.  Null and empty texts stay
    as they are; repeated rows count as copies of the first.  A column ``n_removed`` of the input is replaced.
    """
    rows = keyed(documents)
    copies = materialize(later_copies(rows, min_lines))
    without = F.arrow_udf(_without, "struct<text: string, n_removed: int>")
    cut = rows.join(copies, "row_id", "left").withColumn("cut", without(F.when(F.col("runs").isNotNull(), F.col("doc.text")), "runs"))
    text = F.when(F.col("runs").isNull(), F.col("doc.text")).otherwise(F.col("cut.text"))
    kept = [text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in documents.columns if c != "n_removed"]
    return cut.select(*kept, "cut.n_removed")
