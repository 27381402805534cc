"""Find and hash the words of many texts at once, in flat NumPy arrays over Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BYTE = np.zeros(256, bool)
_WORD_BYTE[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


class Words(NamedTuple):
    """Words of some texts in order: the row of each, its byte range in ``data`` and a 64-bit hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    data: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, so that every bit depends on all others."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n-1 of the hash's base and of its inverse, modulo 2^64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((int(_BASE), pow(int(_BASE), -1, 1 << 64))):
            steps = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a column into (first row, rows) slices of about ``size`` bytes; no text is split. Null counts as empty.

    Only one slice is worked on at a time, so that memory follows the longest text and not the batch.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    total = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(texts):
        done = total[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(total, done + size, "right")))
        yield first, pc.fill_null(texts.slice(first, last - first).cast(pa.large_string()), "")
        first = last
    pa.default_memory_pool().release_unused()


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes, each text followed by a line end, and where each begins (one entry more than texts)."""
    ended = pc.binary_join_element_wise(texts, *(pa.scalar(x, pa.large_string()) for x in ("", "\n")))
    _, offsets, data = ended.buffers()
    at = np.frombuffer(offsets, np.int64)[ended.offset : ended.offset + len(ended) + 1]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; equal bytes give equal hashes wherever they stand."""
    up, down = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.take(_BYTE_VALUE, data, out=total[1:], mode="clip")
    total[1:] *= up[:-1]
    np.cumsum(total, out=total)
    return mix((total[end] - total[start]) * down[start])


def scan(texts: pa.Array, lower: bool = True) -> Words:
    """Split texts into words, runs of letters, digits and non-ASCII characters, compared in lower case by default."""
    data, at = flat_bytes(pc.utf8_lower(texts) if lower else texts)
    inside = np.concatenate(([False], _WORD_BYTE[data]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    return Words(np.searchsorted(at, start, "right") - 1, start, end, range_hashes(data, start, end), data)


def windows(rows: np.ndarray, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(first word, hash) of every run of ``n`` words within a row; a row with fewer words has one run of them all."""
    if not len(rows):
        return np.zeros(0, np.int64), hashes
    total = np.zeros(len(hashes), np.uint64)
    for k in range(min(n, len(rows))):
        same = rows[k:] == rows[: len(rows) - k]
        total[: len(rows) - k] += np.where(same, hashes[k:] * powers(n + 1)[0][k + 1], np.uint64(0))
    full = np.zeros(len(rows), bool)
    full[: max(0, len(rows) - n + 1)] = rows[n - 1 :] == rows[: max(0, len(rows) - n + 1)]
    full[np.flatnonzero(np.concatenate(([True], rows[1:] != rows[:-1])))] = True
    at = np.flatnonzero(full)
    return at, mix(total[at])


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every run of ``n`` words; a text with fewer words has one shingle of them all."""
    at, hashes = windows(words.row, words.hash, n)
    return words.row[at], hashes
