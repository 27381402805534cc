"""Choose documents that resemble good text by importance resampling.

Two generative models, of good and of all text, give hashed word and word-pair frequencies.  A document's weight is the
log ratio of its likelihoods under the two, per n-gram so that length alone decides nothing.  Adding Gumbel noise and
keeping the largest sums draws a sample without replacement in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import textscan
from tidemark.llm.storage import materialize

BUCKETS = 1 << 15
SHARE = 0.8
#: Good documents that the target model is fitted on, at most; far more words than the model has buckets.
MAX_GOOD_ROWS = 200_000
TEMPERATURE = 0.005
_BINS = 4096


def ngrams(chunk: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, bucket) of every word and word pair."""
    words = textscan.scan(chunk)
    at, pairs = textscan.windows(words.row, words.hash, 2)
    return np.concatenate((words.row, words.row[at])), (np.concatenate((words.hash, pairs)) % np.uint64(BUCKETS)).astype(np.int64)


def ngram_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all texts; tasks send one sum per bucket, so the result has a fixed size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, chunk in textscan.chunks(batch.column(0)):
                total += np.bincount(ngrams(chunk)[1], minlength=BUCKETS)
        own = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(total[own])], ["bucket", "n"])

    sums = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(BUCKETS)
    counts[[r["bucket"] for r in sums]] = [r["n"] for r in sums]
    return counts


def good_texts(documents: DataFrame, good_ids: DataFrame, max_rows: int = MAX_GOOD_ROWS) -> DataFrame:
    """Documents to fit the target model on: at most ``max_rows`` of ``good_ids``, those with the smallest hash of their id.

    So bounded, the ids are sent to where the texts are, and no text is shuffled.
    """
    chosen = good_ids.where("doc_id is not null").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return documents.join(F.broadcast(chosen), "doc_id", "left_semi")


def weigh(documents: DataFrame, good: DataFrame) -> DataFrame:
    """(doc_id, weight, key): the mean log ratio of each document's n-grams, and the sum with its noise.

    ``good`` has texts to resemble.  Null and wordless texts can't resemble anything: their weight is null.  The noise
    is drawn from doc_id and text, so a rerun draws the same sample.
    """
    target, raw = ngram_counts(good), ngram_counts(documents)
    expected = (raw + 0.5) / (raw + 0.5).sum()
    ratio = np.log((target + BUCKETS * expected) / (target.sum() + BUCKETS)) - np.log(expected)

    def score(texts: pa.Array) -> pa.Array:
        out = np.full(len(texts), np.nan)
        for first, chunk in textscan.chunks(texts):
            row, bucket = ngrams(chunk)
            n = np.bincount(row, minlength=len(chunk))
            with np.errstate(invalid="ignore"):
                out[first : first + len(chunk)] = np.bincount(row, ratio[bucket], len(chunk)) / n
        return pa.array(out, from_pandas=True)

    uniform = (F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    weighed = documents.select("doc_id", F.arrow_udf(score, "double")("text").alias("weight"), (-F.log(-F.log(uniform))).alias("gumbel"))
    return weighed.select("doc_id", "weight", (F.col("weight") / TEMPERATURE + F.col("gumbel")).alias("key"))


def largest(rows: DataFrame, k: int) -> float:
    """The k-th largest ``key``, narrowed down by counting within bins instead of sorting."""
    low, high = rows.agg(F.min("key"), F.max("key")).first()
    while low < high and np.nextafter(low, high) < high:
        width = (high - low) / _BINS
        place = F.least(F.floor((F.col("key") - low) / width), F.lit(_BINS - 1))
        bins = rows.where(F.col("key").between(low, high)).groupBy(place.alias("bin")).agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high"))
        above = 0
        for r in sorted(bins.collect(), key=lambda r: -r["bin"]):
            if above + r["n"] >= k:
                low, high, k = r["low"], r["high"], k - above
                break
            above += r["n"]
    return low


def resample(documents: DataFrame, good: DataFrame, share: float = SHARE) -> DataFrame:
    """(doc_id, weight, key) of the chosen ``share`` of documents; rows that tie with the last one are chosen too."""
    weighed = materialize(weigh(documents, good))
    able = weighed.where("key is not null")
    k = int(share * able.count())
    return able.where(F.col("key") >= largest(able, k)) if k else able.limit(0)
