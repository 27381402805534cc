"""Choose documents that resemble a target corpus, by importance resampling over hashed words.

A word's bucket is its CRC-32 modulo the number of buckets.  Buckets that the target uses more than the documents do have
a positive gain, and a document's weight is the mean gain of its words.  Noise drawn from the document's id, added to the
weight, makes the highest scores a sample in proportion to the weights, and every rerun draws the same one.

CRC-32 is linear: what a byte adds depends only on the byte and on its distance from the end of the word.  So the sums of
all words of many texts come from one table lookup per byte and one XOR per word.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm import textscan
from tidemark.llm.storage import materialize

BUCKETS = 10_000
SEED = 2024
PERCENT = 10
LEAST_WORDS = 20
BLOCK = 64
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.isin(np.arange(256), [*range(48, 58), *range(97, 123), *range(128, 256)])


def _contributions() -> np.ndarray:
    """What each byte value adds to a CRC-32 at each distance from the end, below BLOCK."""
    last = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        last = (last >> np.uint32(1)) ^ np.where(last & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    rows = [last]
    while len(rows) < BLOCK:
        rows.append((rows[-1] >> np.uint32(8)) ^ last[rows[-1] & np.uint32(255)])
    return np.stack(rows)


_ADDS = _contributions()


def _after_block(crc: np.ndarray) -> np.ndarray:
    """Move earlier bytes' sums on by one block."""
    return np.bitwise_xor.reduce([_ADDS[BLOCK - 1 - i, (crc >> np.uint32(8 * i)) & np.uint32(255)] for i in range(4)])


def crc32s(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The CRC-32 of each byte range; none is empty.  Ranges longer than BLOCK are summed by blocks, which are then folded."""
    if not len(start):
        return np.zeros(0, np.uint32)
    size = end - start
    blocks = -(-size // BLOCK)
    first = np.cumsum(blocks) - blocks
    word = np.repeat(np.arange(len(size)), blocks)
    stop = end[word] - (first[word] + blocks[word] - 1 - np.arange(len(word))) * BLOCK
    length = stop - np.maximum(start[word], stop - BLOCK)
    offset = np.cumsum(length) - length
    distance = np.repeat(offset + length - 1, length) - np.arange(length.sum())
    place = np.repeat(stop - 1, length) - distance
    sums = np.bitwise_xor.reduceat(_ADDS[distance, data[place]], offset)
    crc, longer, k = sums[first], np.flatnonzero(blocks > 1), 1
    while len(longer):
        crc[longer] = _after_block(crc[longer]) ^ sums[first[longer] + k]
        k += 1
        longer = longer[blocks[longer] > k]
    sizes, which = np.unique(size, return_inverse=True)
    return crc ^ np.array([zlib.crc32(bytes(int(n))) for n in sizes], np.uint32)[which]


def word_buckets(chunk: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, bucket) of every word: runs of ASCII letters, digits and other characters beyond ASCII, A-Z in lower case."""
    data, at = textscan.flat_bytes(chunk)
    data = _LOWER[data]
    inside = np.concatenate(([False], _IN_WORD[data]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    return np.searchsorted(at, start, "right") - 1, (crc32s(data, start, end) % BUCKETS).astype(np.int64)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many words of all texts fall into each bucket; every task sends one sum per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, chunk in textscan.chunks(batch.column(0)):
                total += np.bincount(word_buckets(chunk)[1], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    sums = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(BUCKETS, np.int64)
    counts[[r["bucket"] for r in sums]] = [r["n"] for r in sums]
    return counts


def gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the raw texts, both smoothed by one."""
    s, t = float(raw.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((b + 1.0) * s / ((a + 1.0) * t))) for a, b in zip(raw.tolist(), target.tolist())], np.int64)


def weigh(documents: DataFrame, target: DataFrame) -> DataFrame:
    """(doc_id, n_features, weight, score) of every document.

    Null and wordless texts have no features and weight 0.  A null id draws the noise of an empty one.
    """
    gain = gains(bucket_counts(documents), bucket_counts(target))

    def score(texts: pa.Array) -> pa.Array:
        n, total = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        for first, chunk in textscan.chunks(texts):
            row, bucket = word_buckets(chunk)
            rows = slice(first, first + len(chunk))
            n[rows] = np.bincount(row, minlength=len(chunk))
            total[rows] = np.bincount(row, gain[bucket], len(chunk))
        return pa.StructArray.from_arrays([pa.array(n), pa.array(total // np.maximum(n, 1))], ["n_features", "weight"])

    digest = F.sha2(F.concat(F.lit(f"{SEED}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / F.lit(4294967296.0)
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    weighed = documents.select("doc_id", F.arrow_udf(score, "n_features long, weight long")("text").alias("w"), noise.alias("noise"))
    return weighed.select("doc_id", "w.n_features", "w.weight", (F.col("w.weight") + F.col("noise")).alias("score"))


def draw(documents: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS) -> DataFrame:
    """Every document with its weight, score and rank among those drawn: ``percent`` of all with ``least_words`` or more.

    Undrawn documents have no rank.  Ties go to the smaller id.  Scores are whole numbers between about -45,000 and
    65,000 whatever the corpus, so counts per score are a small table that tells each score's first rank; ranks within a
    score, which the noise keeps to a small share of all rows, are then counted apart.
    """
    weighed = materialize(weigh(documents, target))
    able = F.col("n_features") >= least_words
    higher = Window.orderBy(F.desc("score"))
    counts = weighed.where(able).groupBy("score").agg(F.count("*").alias("n")).select(
        "score", (F.sum("n").over(higher) - F.col("n")).alias("above"), F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100).alias("drawn"))
    placed = weighed.join(counts.where("above < drawn"), "score", "left").withColumn("above", F.when(able, F.col("above")))
    rank = F.col("above") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    out = ["doc_id", "n_features", "weight", "score"]
    near = placed.where("above is not null").select(*out, "drawn", rank.alias("rank"))
    rest = placed.where("above is null").select(*out, F.lit(None).cast("long").alias("rank"))
    return near.select(*out, F.when(F.col("rank") <= F.col("drawn"), F.col("rank")).alias("rank")).union(rest)
