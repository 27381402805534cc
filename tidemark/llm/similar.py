"""Join documents whose sets of five-word runs are similar, by MinHash prefixes and exact verification.

Every text has a MinHash signature in each of TREES trees.  Documents match where they share a prefix of one; its length
is the greatest that finds similar pairs at the wanted recall.  Equal texts are compared once, for all of them.

Texts that share a prefix are first compared with a few of their number, which joins most of a class.  Where some stay
apart, the whole group is compared, block against block.  Only links that join something are written, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm import textscan
from tidemark.llm.graph import components
from tidemark.llm.storage import keyed, materialize

WORDS = 5
SIMILARITY = 0.8
TREES = 32
DEPTH = 12
RECALL = 0.995
#: Texts of a group that all its others are compared with first; smaller groups are done after that.
HUBS = 8
#: What one task compares with as much again.
BLOCK_TEXTS = 1024
BLOCK_BYTES = 2 << 20


def matched_prefix(similarity: float = SIMILARITY, recall: float = RECALL, trees: int = TREES, depth: int = DEPTH) -> int:
    """The longest prefix at which at least one tree joins a pair of that similarity with probability ``recall``."""
    while depth > 1 and 1 - (1 - similarity**depth) ** trees < recall:
        depth -= 1
    return depth


def prefixes(rows: np.ndarray, hashes: np.ndarray, trees: int, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The texts that have shingles, and for each the key of its prefix in every tree."""
    starts = np.flatnonzero(np.concatenate(([True], rows[1:] != rows[:-1]))) if len(rows) else np.zeros(0, np.int64)
    keys = np.zeros((len(starts), trees), np.uint64)
    seeds = textscan.mix(np.arange(1, trees * depth + 1, dtype=np.uint64) << np.uint64(20)) | np.uint64(1)
    for tree in range(trees if len(starts) else 0):
        for seed in seeds[tree * depth : (tree + 1) * depth]:
            keys[:, tree] = textscan.mix(keys[:, tree] + np.minimum.reduceat(hashes * seed, starts) + seed)
    return rows[starts], keys


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, rows, hashes) for some texts at a time: the distinct word runs of each, in order of row and hash."""
    for first, chunk in textscan.chunks(texts):
        rows, hashes = textscan.shingles(textscan.scan(chunk), WORDS)
        order = np.lexsort((hashes, rows))
        rows, hashes = rows[order], hashes[order]
        new = np.concatenate(([True], (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])))[: len(rows)]
        yield first, rows[new], hashes[new]


def _sketch(trees: int, depth: int):
    """A column of each text's content hash, equal for equal sets of word runs, and its prefix keys; null without words."""
    kind = pa.struct([("content", pa.int64()), ("keys", pa.list_(pa.int64()))])

    def sketch(texts: pa.Array) -> pa.Array:
        content, keys = [None] * len(texts), [None] * len(texts)
        for first, rows, hashes in shingle_sets(texts):
            own, found = prefixes(rows, hashes, trees, depth)
            sums = np.add.reduceat(textscan.mix(hashes + np.uint64(1)), np.searchsorted(rows, own)) if len(own) else found[:, 0]
            for row, whole, key in zip(own, textscan.mix(sums).view(np.int64).tolist(), found.view(np.int64)):
                content[first + row], keys[first + row] = whole, key
        return pa.StructArray.from_arrays([pa.array(content, pa.int64()), pa.array(keys, kind[1].type)], fields=list(kind))

    return F.arrow_udf(sketch, "struct<content: long, keys: array<long>>")


def _shingles(texts: pa.Array) -> pa.Array:
    sets = [np.zeros(0, np.int64)] * len(texts)
    for first, rows, hashes in shingle_sets(texts):
        edges = np.searchsorted(rows, np.arange(rows[-1] + 2)) if len(rows) else [0]
        for row, (start, end) in enumerate(zip(edges, edges[1:])):
            sets[first + row] = hashes[start:end].view(np.int64)
    return pa.array(sets, pa.list_(pa.int64()))


def _dealt(members: DataFrame, key: str) -> DataFrame:
    """Add ``n``, the size of each text's group, and deal groups of two and more into blocks."""
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("bytes") / BLOCK_BYTES)).cast("int")
    sizes = members.groupBy(key).agg(F.count("*").alias("n"), blocks.alias("blocks")).where("n > 1")
    return members.join(sizes, key).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))


def _hub_pairs(dealt: DataFrame) -> DataFrame:
    """(a, b, cell) for the pairs of each text with the hubs of its groups, each pair once."""
    order = Window.partitionBy("key").orderBy(F.xxhash64("id"), "id")
    hubs = dealt.select("key", "id", "blocks", F.row_number().over(order).alias("place")).where(F.col("place") <= HUBS)
    hubs = hubs.select("key", F.col("id").alias("hub"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    both = dealt.select("key", "id", "block").join(hubs, ["key", "block"]).where("id <> hub")
    return both.groupBy(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).agg(F.min(F.struct("key", "block")).alias("cell"))


def _cells(dealt: DataFrame, key: str, sets: DataFrame) -> DataFrame:
    """One row for any two blocks of a group, and for each with itself, with the ``members`` of both."""
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    placed = dealt.join(sets, "id").select(key, "id", "root", "block", "shingles", other)
    return placed.groupBy(key, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).agg(
        F.collect_list(F.struct("block", "id", "root", "shingles")).alias("members"))


def _neighbours(members: pa.StructArray, similarity: float) -> Iterator[tuple[int, np.ndarray]]:
    """Each text of a cell with the later ones that are similar; of two blocks, only pairs across them are compared."""
    block, sets = members.field("block").to_numpy(), members.field("shingles")
    order = np.argsort(block, kind="stable")
    sets, block = sets.take(pa.array(order)), block[order]
    size = sets.value_lengths().to_numpy().astype(np.int64)
    codes = np.unique(sets.flatten().to_numpy(), return_inverse=True)[1]
    starts = np.concatenate(([0], np.cumsum(size)))
    second = int(np.searchsorted(block, block[-1])) if block[0] != block[-1] else 0
    held = np.zeros(len(codes), bool)
    for one in range(second or len(block) - 1):
        first, own = second or one + 1, codes[starts[one] : starts[one + 1]]
        held[own] = True
        shared = np.add.reduceat(held[codes[starts[first] :]], starts[first:-1] - starts[first], dtype=np.int64)
        held[own] = False
        yield order[one], order[first + np.flatnonzero(shared >= similarity * (size[one] + size[first:] - shared))]


def _joining(similarity: float):
    """A column of links between a cell's similar texts that join different roots, no more than it takes."""

    def joining(cells: pa.Array) -> pa.Array:
        out = []
        for cell in cells:
            ids, root, found = cell.values.field("id").to_numpy(), cell.values.field("root").to_numpy().copy(), []
            for one, others in _neighbours(cell.values, similarity):
                for other in others[np.unique(root[others], return_index=True)[1]]:
                    if root[other] != root[one]:
                        found.append({"a": ids[one], "b": ids[other]})
                        root[root == root[other]] = root[one]
            out.append(found)
        return pa.array(out, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    return F.arrow_udf(joining, "array<struct<a: long, b: long>>")


def _counting(similarity: float):
    """A column of how many similar texts each text of a cell meets there."""

    def counting(cells: pa.Array) -> pa.Array:
        out = []
        for cell in cells:
            ids = cell.values.field("id").to_numpy()
            links = np.zeros(len(ids), np.int64)
            for one, others in _neighbours(cell.values, similarity):
                links[one] += len(others)
                links[others] += 1
            out.append([{"id": i, "links": n} for i, n in zip(ids, links)])
        return pa.array(out, pa.list_(pa.struct([("id", pa.int64()), ("links", pa.int64())])))

    return F.arrow_udf(counting, "array<struct<id: long, links: long>>")


def _similar(similarity: float):
    """A column of links that join the same texts as those pairs of a cell whose sets have at least that Jaccard similarity.

    Each text is linked with the one of least ``place`` that it is connected with, which is mostly the same in all cells.
    """

    def similar(members: pa.Array, pairs: pa.Array) -> pa.Array:
        out = []
        for own, wanted in zip(members, pairs):
            ids, sets = own.values.field("id").to_numpy(), own.values.field("shingles")
            order, size = np.argsort(ids), sets.value_lengths().to_numpy().astype(np.int64)
            codes = np.unique(sets.flatten().to_numpy(), return_inverse=True)[1]
            ends = np.cumsum(size)
            a, b = (order[np.searchsorted(ids, wanted.values.field(x).to_numpy(), sorter=order)] for x in "ab")
            by_a = np.argsort(a, kind="stable")
            a, b = a[by_a], b[by_a]
            by_place = np.lexsort((ids, own.values.field("place").to_numpy()))
            rank = np.argsort(by_place)
            root = rank.copy()
            for one, first, last in zip(*(x.tolist() for x in _runs(a))):
                held = np.zeros(len(codes), bool)
                held[codes[ends[one] - size[one] : ends[one]]] = True
                shared = np.add.reduceat(held[codes], ends - size, dtype=np.int64)[b[first:last]]
                near = shared >= similarity * (size[one] + size[b[first:last]] - shared)
                joined = np.unique(root[np.append(b[first:last][near], one)])
                root[np.isin(root, joined)] = joined[0]
            out.append([{"a": ids[by_place[root[x]]], "b": ids[x]} for x in np.flatnonzero(root != rank)])
        return pa.array(out, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    return F.arrow_udf(similar, "array<struct<a: long, b: long>>")


def _runs(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The values of a sorted array, and where each begins and ends."""
    value, first = np.unique(x, return_index=True)
    return value, first, np.append(first[1:], len(x))


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that connect the same texts as the pairs with at least that Jaccard similarity; a cell reads each of its sets once."""
    members = pairs.select("cell", F.explode(F.array("a", "b")).alias("id")).distinct().join(sets, "id")
    members = members.groupBy("cell").agg(F.collect_list(F.struct("id", "shingles", F.xxhash64("id").alias("place"))).alias("members"))
    wanted = pairs.groupBy("cell").agg(F.collect_list(F.struct("a", "b")).alias("pairs"))
    return members.join(wanted, "cell").select(F.inline(_similar(similarity)("members", "pairs")))


class Classes(NamedTuple):
    """``rows``: (row_id, content) of all documents.  ``texts``: (content, id, n, bytes, root) of different texts with
    words, ``id`` being the first row with a text and ``root`` the first of its class.  ``sets``: (id, shingles) of those that share a prefix."""

    rows: DataFrame
    texts: DataFrame
    sets: DataFrame


def find_classes(rows: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> Classes:
    """Group keyed documents whose texts a chain of similar texts connects."""
    sketch = _sketch(TREES, matched_prefix(similarity, recall))
    made = materialize(rows.select("row_id", F.octet_length("doc.text").alias("bytes"), sketch("doc.text").alias("s")).select("row_id", "bytes", "s.*"))
    texts = materialize(made.where("content is not null").groupBy("content").agg(F.min("row_id").alias("id"), F.count("*").alias("n"), F.max("bytes").alias("bytes")))
    firsts = made.join(texts.select(F.col("id").alias("row_id")), "row_id", "left_semi").withColumnRenamed("row_id", "id")
    keys = firsts.select("id", "bytes", F.posexplode("keys").alias("tree", "key")).select("id", "bytes", F.xxhash64("tree", "key").alias("key"))
    dealt = materialize(_dealt(keys, "key"))
    # Written first, so that Spark sees how few they are and doesn't shuffle all texts to pick some.
    compared = rows.join(materialize(dealt.select(F.col("id").alias("row_id")).distinct()), "row_id", "left_semi")
    sets = materialize(compared.select(F.col("row_id").alias("id"), F.arrow_udf(_shingles, "array<long>")("doc.text").alias("shingles")))

    links = materialize(_verified(materialize(_hub_pairs(dealt)), sets, similarity))
    roots = components(links)
    # In groups larger than the hubs and one more, some pairs are still to be compared, unless all are in one class by now.
    placed = dealt.where(F.col("n") > HUBS + 1).join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    apart = placed.groupBy("key").agg(F.min("root").alias("first"), F.max("root").alias("last")).where("first < last").select("key")
    more = materialize(_cells(placed.join(apart, "key", "left_semi"), "key", sets).select(F.inline(_joining(similarity)("members"))))
    if not more.isEmpty():
        roots = components(roots.selectExpr("root as a", "id as b").union(more))
    return Classes(made.select("row_id", "content"), materialize(texts.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))), sets)


def count_links(classes: Classes, similarity: float = SIMILARITY) -> DataFrame:
    """(id, links): how many different texts are similar to each text of a class of several.

    Similar texts are always in one class, so each class is compared with itself, in blocks; only sums leave a task.
    """
    members = _dealt(classes.texts.select("id", "bytes", "root"), "root")
    met = _cells(members, "root", classes.sets).select(F.inline(_counting(similarity)("members")))
    return met.groupBy("id").agg(F.sum("links").alias("links"))


def join_similar(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: doc_id, class_id (the doc_id of the first document of its class), class_row, copies and links.

    ``copies`` counts the other rows with the same set of word runs, ``links`` the different texts that are similar to
    its own.  Texts without words stand alone.
    """
    rows = keyed(documents)
    classes = find_classes(rows, similarity)
    texts = classes.texts.join(count_links(classes, similarity), "id", "left").select("content", "root", "n", "links")
    found = classes.rows.join(texts, "content", "left").select(
        "row_id", F.coalesce("root", "row_id").alias("class_row"), (F.coalesce("n", F.lit(1)) - 1).alias("copies"), F.coalesce("links", F.lit(0)).alias("links"))
    ids = rows.select("row_id", F.col("doc.doc_id").alias("doc_id"))
    return found.join(ids, "row_id").join(ids.selectExpr("row_id as class_row", "doc_id as class_id"), "class_row").select(
        "doc_id", "class_id", "class_row", "copies", "links")


def drop_similar(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Keep the first document of every class, with all its columns; documents without words are all kept."""
    rows = keyed(documents)
    classes = find_classes(rows, similarity)
    firsts = classes.texts.where("id = root").select(F.col("id").alias("row_id"))
    return rows.join(firsts.union(classes.rows.where("content is null").select("row_id")), "row_id", "left_semi").select("doc.*")
