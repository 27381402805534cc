"""Find phrases whose words occur together far more often than apart, per language.

A phrase can only be frequent if its parts are, so phrases grow word by word: tasks count hashes of those whose parts are
frequent, and the hashes that reach the least count become a filter of fixed size.  Phrases that pass the filters are
candidates.  They are put into tries by the hash of their first one or two words, so that a text position is looked up in
two tries at most, however many there are.  Every trie is sent to all tasks, where the states of its text positions advance together.  Only these exact counts enter the result; the filters decide nothing else.

Nearly every task holds nearly every frequent phrase, but one has to spell it out.  So each text gets a luck, at least k
for one text in 2^k, and the filters also tell how lucky the luckiest text with a phrase is: only that one spells it.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm import textscan
from tidemark.llm.storage import materialize
from tidemark.llm.trie import DoubleArrayTrie

LEAST = 10
LONGEST = 3
#: A phrase goes if a longer one has at least this percentage of its occurrences.
COVERED = 50
TOP = 2000
PHRASES_PER_TRIE = 200_000
TRIES_PER_PASS = 6
FILTER_CELLS = 1 << 24
_BLOCK = 1 << 16
#: Hashes are 48 bits long; the bits below make room for a text's luck.
_LUCK_BITS = np.uint64(6)
_HASH_BITS = np.uint64(48)
CHUNK_BYTES = 1 << 20
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BREAK = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_IN_WORD = ~_BREAK & ~np.isin(np.arange(256), list(b" \t"))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SPACE, _LINE_END = 32, 10


class Words(NamedTuple):
    """Words of some texts: row, byte range in ``data`` and hash of each, and whether a piece goes on after it."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    joined: np.ndarray
    data: np.ndarray

    def runs(self, n: int) -> np.ndarray:
        """The first words of all runs of ``n`` words within a piece."""
        whole = np.ones(max(0, len(self.row) - n + 1), bool)
        for k in range(n - 1):
            whole &= self.joined[k : k + len(whole)]
        return np.flatnonzero(whole)

    def hashes(self, first: np.ndarray, n: int, seeds: np.ndarray) -> np.ndarray:
        """A hash of the language and the words of each run."""
        total = seeds[self.row[first]]
        for k in range(n):
            total = total * _FACTOR + self.hash[first + k]
        return textscan.mix(total) >> (np.uint64(64) - _HASH_BITS)

    def homes(self, n: int) -> np.ndarray:
        """For each word, the hash that tells the trie of phrases that begin there: of the word itself, or for ``n`` > 1 of it and the next."""
        total = self.hash if n == 1 else self.hash * _FACTOR + np.append(self.hash[1:], self.hash[:1])
        return (textscan.mix(total) >> np.uint64(1)).astype(np.int64)

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """The words' bytes with a space after words that a piece goes on after, and a line end after others; where each word starts."""
        keep = np.zeros(len(self.data), np.int8)
        keep[self.start], keep[self.end] = 1, -1
        keep = np.cumsum(keep, dtype=np.int8).view(bool)
        keep[self.end] = True
        data = self.data.copy()
        data[self.end] = np.where(self.joined, _SPACE, _LINE_END)
        size = self.end - self.start + 1
        return data[keep], np.cumsum(size) - size


def split(chunk: pa.Array) -> Words:
    """Cut texts into words; a space or tab ends a word, and punctuation or a line end also ends a piece."""
    data, at = textscan.flat_bytes(chunk)
    data = _LOWER[data]
    inside = np.concatenate(([False], _IN_WORD[data]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    joined = ~np.logical_or.reduceat(_BREAK[data], end) if len(end) else np.zeros(0, bool)
    return Words(np.searchsorted(at, start, "right") - 1, start, end, textscan.range_hashes(data, start, end), joined, data)


def _per_chunk(rows: DataFrame, schema: str, make: Callable[[], Callable[[Words, list[str], np.ndarray], pa.RecordBatch | None]]) -> DataFrame:
    """Apply what ``make`` returns in each task to the words, the languages and each text's language number, chunk by chunk."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            which = langs.indices.to_numpy()
            for first, chunk in textscan.chunks(batch.column(1), CHUNK_BYTES):
                words = split(chunk)
                if len(words.row) and (out := work(words, langs.dictionary.to_pylist(), which[first : first + len(chunk)])) is not None:
                    yield out

    return rows.select("lang", "text").mapInArrow(run, schema)


def _seeds(langs: list[str]) -> np.ndarray:
    return np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in langs], np.uint64)


def _luck(words: Words, texts: int) -> np.ndarray:
    """A whole number for each text that depends on its words alone: k or more for one text in 2^k, and 62 at most."""
    total = np.zeros(texts, np.uint64)
    first = np.flatnonzero(np.concatenate(([True], words.row[1:] != words.row[:-1])))
    total[words.row[first]] = np.add.reduceat(words.hash, first)
    total = textscan.mix(total) | np.uint64(1 << 62)
    return np.bitwise_count((total & (~total + np.uint64(1))) - np.uint64(1)).astype(np.uint64)


def _grown(words: Words, n: int, shorter: np.ndarray) -> np.ndarray:
    """The first words of runs of ``n`` words whose two parts of one word less begin among ``shorter``."""
    begins = np.zeros(len(words.row) + 1, bool)
    begins[shorter] = True
    first = words.runs(n)
    return first[begins[first] & begins[first + 1]]


def _frequent(rows: DataFrame, n: int, known: list[np.ndarray], least: int) -> np.ndarray:
    """The filter for phrases of ``n`` words with ``least`` or more occurrences, by their hash modulo its size.

    It holds 0 where there are none.  Else it holds one more than the luck of the luckiest text with a phrase, the least of
    them where several phrases meet.  Its size is fixed; where it fills up, more candidates are counted, and none is lost.
    """

    def make():
        def count(words: Words, langs: list[str], which: np.ndarray) -> pa.RecordBatch:
            seeds, first = _seeds(langs)[which], words.runs(max(1, n - 1))
            if n > 1:
                first = _grown(words, n, first[known[-1][words.hashes(first, n - 1, seeds) % np.uint64(FILTER_CELLS)] > 0])
            marked = np.sort(words.hashes(first, n, seeds) << _LUCK_BITS | _luck(words, len(which))[words.row[first]])
            hashes = marked >> _LUCK_BITS
            last = np.flatnonzero(np.concatenate((hashes[1:] != hashes[:-1], np.ones(min(1, len(hashes)), bool))))
            luck = (marked[last] & ((np.uint64(1) << _LUCK_BITS) - np.uint64(1))).astype(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(hashes[last].astype(np.int64)), pa.array(np.diff(last, prepend=-1)), pa.array(luck)], ["hash", "n", "luck"])

        return count

    def pack(group: pa.Table) -> pa.Table:
        cell = group["hash"].to_numpy() % FILTER_CELLS
        luck = np.full(_BLOCK, 255, np.uint8)
        np.minimum.at(luck, cell % _BLOCK, group["luck"].to_numpy().astype(np.uint8))
        return pa.table({"block": [int(cell[0]) // _BLOCK], "luck": [(luck + np.uint8(1)).tobytes()]})

    counts = _per_chunk(rows, "hash long, n long, luck long", make).groupBy("hash").agg(F.sum("n").alias("n"), F.max("luck").alias("luck"))
    often = counts.where(F.col("n") >= least).select("hash", "luck")
    known = np.zeros((FILTER_CELLS // _BLOCK, _BLOCK), np.uint8)
    for row in often.groupBy(F.floor(F.col("hash") % FILTER_CELLS / _BLOCK)).applyInArrow(pack, "block long, luck binary").toLocalIterator():
        known[row["block"]] = np.frombuffer(row["luck"], np.uint8)
    return known.ravel()


def _candidates(rows: DataFrame, known: list[np.ndarray]) -> DataFrame:
    """(lang, phrase, home) of all phrases that pass the filters, once each; ``home`` is the hash that tells their trie."""

    def make():
        def spell(words: Words, langs: list[str], which: np.ndarray) -> pa.RecordBatch:
            seeds, luck, first = _seeds(langs)[which], _luck(words, len(which)), words.runs(1)
            raw, lang, phrase, home = words.data.tobytes(), [], [], []
            for n, cells in enumerate(known, 1):
                first = _grown(words, n, first) if n > 1 else first
                hashes = words.hashes(first, n, seeds)
                cell = cells[hashes % np.uint64(FILTER_CELLS)]
                mine = np.flatnonzero((cell > 0) & (luck[words.row[first]] + np.uint64(1) >= cell))
                new = first[mine[np.unique(hashes[mine], return_index=True)[1]]]
                home.append(words.homes(n)[new])
                lang += [langs[i] for i in which[words.row[new]]]
                phrase += [b" ".join(raw[words.start[i + k] : words.end[i + k]] for k in range(n)) for i in new.tolist()]
                first = first[cell > 0]
            return pa.RecordBatch.from_arrays([pa.array(lang, pa.string()), pa.array(phrase, pa.binary()).cast(pa.string()), pa.array(np.concatenate(home))], ["lang", "phrase", "home"])

        return spell

    return _per_chunk(rows, "lang string, phrase string, home long", make).distinct()


def _trie(phrases: DataFrame) -> DoubleArrayTrie:
    """The trie of phrases (key, lang, phrase), whose keys run from 0."""
    texts = phrases.select("key", F.concat_ws("\n", "lang", "phrase").cast("binary").alias("text")).orderBy("key").toArrow()
    return DoubleArrayTrie(texts["text"].to_pylist())


def _trie_counts(rows: DataFrame, tries: dict[int, Broadcast[DoubleArrayTrie]], of: int) -> DataFrame:
    """(trie, key, n): how often the phrases of some of all ``of`` tries occur, in one pass over all texts."""

    def walk(trie: DoubleArrayTrie, state: np.ndarray, at: np.ndarray, data: np.ndarray) -> np.ndarray:
        """The keys found, from a state and a place for every word that a phrase of this trie may begin with."""
        state, at, ended = state[state >= 0], at[state >= 0], [np.zeros(0, np.int32)]
        while len(at):
            byte = data[at]
            ended.append(trie.key[state[(byte == _SPACE) | (byte == _LINE_END)]])
            state, alive = trie.step(state, byte)
            state, at = state[alive], at[alive] + 1
        keys = np.concatenate(ended)
        return keys[keys >= 0]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {i: np.zeros(t.value.key.max(initial=0) + 1, np.int64) for i, t in tries.items()}
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            which = langs.indices.to_numpy()
            roots = {i: np.array([t.value.walk(x.encode() + b"\n") for x in langs.dictionary.to_pylist()], np.int64)[which] for i, t in tries.items()}
            for first, chunk in textscan.chunks(batch.column(1), CHUNK_BYTES):
                words = split(chunk)
                data, at = words.spaced()
                one, more = words.homes(1) % of, words.homes(2) % of
                for i, t in tries.items():
                    own = np.flatnonzero((one == i) | (more == i))
                    total[i] += np.bincount(walk(t.value, roots[i][first + words.row[own]], at[own], data), minlength=len(total[i]))
        for i, counts in total.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(used), i)), pa.array(used), pa.array(counts[used])], ["trie", "key", "n"])

    return rows.select("lang", "text").mapInArrow(count, "trie long, key long, n long").groupBy("trie", "key").agg(F.sum("n").alias("n"))


def phrase_counts(documents: DataFrame, least: int = LEAST, longest: int = LONGEST) -> DataFrame:
    """(lang, phrase, n) of every phrase of up to ``longest`` words that occurs ``least`` times or more in its language."""
    rows = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    known: list[np.ndarray] = []
    for n in range(1, longest + 1):
        known.append(_frequent(rows, n, known, least))
    found = materialize(_candidates(rows, known))
    tries = max(1, math.ceil(found.count() / PHRASES_PER_TRIE))
    keyed = materialize(found.withColumn("trie", F.col("home") % tries).withColumn("key", F.row_number().over(Window.partitionBy("trie").orderBy("lang", "phrase")).cast("long") - 1))
    counts = []
    for i in range(0, tries, TRIES_PER_PASS):
        own = range(i, min(tries, i + TRIES_PER_PASS))
        shared = {j: documents.sparkSession.sparkContext.broadcast(_trie(keyed.where(F.col("trie") == j))) for j in own}
        counted = keyed.where(F.col("trie").isin(*own)).join(_trie_counts(rows, shared, tries), ["trie", "key"])
        counts.append(materialize(counted.select("lang", "phrase", "n").where(F.col("n") >= least)))
        for trie in shared.values():
            trie.unpersist()
    return reduce(DataFrame.union, counts)


def word_totals(documents: DataFrame) -> DataFrame:
    """(lang, n): the number of words per language."""

    def make():
        def count(words: Words, langs: list[str], which: np.ndarray) -> pa.RecordBatch:
            n = np.bincount(which[words.row], minlength=len(langs))
            return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(n)], ["lang", "n"])

        return count

    rows = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    return _per_chunk(rows, "lang string, n long", make).groupBy("lang").agg(F.sum("n").alias("n"))


def _part(first: int | Column, size: int | Column) -> Column:
    return F.array_join(F.slice("words", first, size), " ")


def collocations(documents: DataFrame, least: int = LEAST, longest: int = LONGEST, covered: int = COVERED, top: int = TOP) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words: lang, rank, phrase, a, l, r, n, score.

    Cut in two, a phrase with ``a`` occurrences has parts with ``l`` and ``r``; its score is 1,000,000 a² / (l r), rounded
    down, at the cut where that is least.  Phrases that mostly occur inside one longer phrase are left out.  ``n`` counts
    the language's words.  A null language counts as ``und``; null and empty texts have no words.
    """
    counts = phrase_counts(documents, least, longest)
    phrases = counts.select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words")).where(F.size("words") > 1)
    cut = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    cut = cut.select("lang", "phrase", "a", "cut", _part(1, F.col("cut")).alias("left"), _part(F.col("cut") + 1, F.size("words")).alias("right"))
    cut = cut.join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cut = cut.join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    # Products of three counts pass 64 bits.
    exact = {x: f"cast({x} as decimal(15,0))" for x in "alr"}
    score = F.expr(f"cast(1000000 as decimal(7,0)) * {exact['a']} * {exact['a']} div ({exact['l']} * {exact['r']})")
    best = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
    sizes = F.sequence(F.lit(2), F.size("words") - 1)
    inside = F.flatten(F.transform(sizes, lambda n: F.transform(F.sequence(F.lit(1), F.size("words") - n + 1), lambda i: _part(i, n))))
    longer = phrases.where(F.size("words") > 2).select("lang", F.explode(inside).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = best.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.join(word_totals(documents), "lang").select("lang", "rank", "phrase", "a", "best.l", "best.r", "n", "best.score")
