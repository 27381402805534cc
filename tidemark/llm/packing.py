"""Pack documents into training sequences by best fit over a histogram of lengths.

Texts become token pieces of at most one sequence.  How many pieces have each length is all the plan needs: best fit
runs over these counts, not over documents, so it is as small for a billion documents as for a thousand.  Each piece
then takes the planned slot that its rank among the pieces of its length points to.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import textscan
from tidemark.llm.storage import materialize

SEQUENCE_LENGTH = 1024
END_OF_TEXT = 2
ROWS_PER_RANKING = 50_000
BYTES_AT_ONCE = 1 << 21
_SPACE = r"\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200b}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
#: Texts with runs of white space, rare spaces or special tokens can't be cut at spaces before encoding.
_UNUSUAL = rf"[{_SPACE}][{_SPACE}]|[{_SPACE}]\z|[{_SPACE[2:]}]|<\|"
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Slots(NamedTuple):
    """Pieces ``rank`` to ``rank_end`` of one length fill sequences from ``sequence`` on, ``each`` to a sequence, from ``offset``."""

    length: int
    rank: int
    rank_end: int
    sequence: int
    each: int
    offset: int


class Encoder:
    """Token ids of many texts: each distinct word is encoded once, with the same result as encoding whole texts."""

    def __init__(self, folder: str) -> None:
        import tiktoken
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.words = tiktoken.Encoding("words", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.begins_word = np.zeros(max(ranks.values()) + 1, bool)
        self.begins_word[[rank for token, rank in ranks.items() if token.startswith(b" ")]] = True

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, without special tokens."""
        unusual = pc.match_substring_regex(texts, _UNUSUAL).to_numpy(zero_copy_only=False)
        split = pc.split_pattern(pc.if_else(pa.array(unusual), "", texts), " ")
        words = split.flatten().dictionary_encode()
        index, ends = words.indices.to_numpy(), np.cumsum(pc.list_value_length(split).to_numpy())
        known = self.words.encode_to_numpy("".join(" " + w if w else " -" for w in words.dictionary.to_pylist())).astype("<u4")
        at = np.append(np.flatnonzero(self.begins_word[known]), len(known))
        size = np.diff(at)
        for i, end in enumerate(ends):
            if unusual[i]:
                yield np.array(self.whole.encode(texts[i].as_py(), add_special_tokens=False).ids, "<u4")
                continue
            own = index[ends[i - 1] if i else 0 : end]
            first = np.array(self.words.encode_ordinary(words.dictionary[own[0]].as_py()), "<u4")
            own = own[1:]
            n = size[own]
            within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            yield np.concatenate([first, known[np.repeat(at[own], n) + within]])


@lru_cache(1)
def _encoder(folder: str) -> Encoder:
    return Encoder(folder)


def token_pieces(documents: DataFrame, tokenizer_dir: str, sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Cut each document's ids, ended by one end-of-text id, into pieces of at most one sequence.

    Only longer documents are cut; then all pieces but the first are full.  A null text counts as empty.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_dir)
        for batch in batches:
            rows = []
            found = (ids for _, texts in textscan.chunks(batch.column(1), BYTES_AT_ONCE) for ids in encoder.encode(texts))
            for i, ids in enumerate(found):
                ids = np.append(ids, np.uint32(END_OF_TEXT)).astype("<u4")
                edges = [0, *range((len(ids) - 1) % sequence_length + 1, len(ids) + 1, sequence_length)]
                rows += [(i, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
            row, piece, start, length, crc = (np.array(x, np.int64) for x in zip(*rows)) if rows else [np.zeros(0, np.int64)] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def plan_slots(counts: dict[int, int], sequence_length: int = SEQUENCE_LENGTH) -> list[Slots]:
    """Best fit, longest pieces first, over how many pieces have each length.

    Sequences with equal room are kept as runs of numbers, so the work depends on the lengths alone.
    """
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)
    plan, used = [], 0
    for length in sorted((n for n, count in counts.items() if count), reverse=True):
        rank, count = 0, counts[length]
        while rank < count:
            left = next((r for r in range(length, sequence_length) if room[r]), sequence_length)
            each = left // length
            need = -(-(count - rank) // each)
            if left == sequence_length:
                first, there = used, need
                used += need
            else:
                first, there = room[left].pop()
                if there > need:
                    room[left].append((first + need, there - need))
                    there = need
            end = min(count, rank + there * each)
            plan.append(Slots(length, rank, end, first, each, sequence_length - left))
            full, rest = divmod(end - rank, each)
            if full:
                room[left - each * length].append((first, full))
            if rest:
                room[left - rest * length].append((first + full, 1))
            rank = end
    return plan


def pack(documents: DataFrame, tokenizer_dir: str, sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Place every piece of every document: doc_id, piece, start, length, ids_crc32, sequence_id and offset.

    Sequences are filled without gaps from offset 0.  Repeated rows and ids are packed as often as they occur.
    """
    spark = documents.sparkSession
    pieces = materialize(token_pieces(documents, tokenizer_dir, sequence_length))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = spark.createDataFrame(plan_slots(counts, sequence_length) or [], "length long, rank long, rank_end long, sequence long, each long, offset long")

    # Ranks within a length: rows are numbered within small groups, which begin where earlier groups of the length end.
    groups = 1 + sum(counts.values()) // ROWS_PER_RANKING
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    begin = pieces.groupBy("length", "part").agg(F.count("*").alias("n")).selectExpr(
        "length", "part", "sum(n) over (partition by length order by part) - n as begin")
    ranked = pieces.selectExpr("*", "row_number() over (partition by length, part order by doc_id, piece, ids_crc32) - 1 as within")
    placed = ranked.join(begin, ["length", "part"]).withColumn("place", F.col("begin") + F.col("within")).join(
        F.broadcast(slots.withColumnRenamed("length", "of").withColumnRenamed("offset", "from")),  # bounded by the sequence length
        (F.col("of") == F.col("length")) & (F.col("place") >= F.col("rank")) & (F.col("place") < F.col("rank_end")))
    return placed.selectExpr(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence + (place - rank) div each as sequence_id",
        "`from` + (place - rank) % each * length as offset")
