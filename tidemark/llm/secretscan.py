"""Find passwords, keys and tokens in texts.

All rules are compiled into one automaton that reads each text once, from its end to its start, and so tells at every
byte which rules have a match that begins there.  Matches are then walked forward from the leftmost such byte; they don't
overlap within a rule.  The longest match counts, which for these rules is also the one that a greedy search finds.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import textscan
from tidemark.llm.automaton import BETWEEN, Automaton
from tidemark.llm.storage import small_batches


class Rule(NamedTuple):
    """A kind of secret: ``lead`` comes before the secret itself, which has ``least`` characters or is no match.

    A match that is too short still covers its text.  ``fold`` ignores the case of A-Z.
    """

    kind: str
    lead: str
    secret: str
    least: int = 1
    fold: bool = False


# A run's end doesn't depend on where a match begins in it, so its least length can stand in the pattern.
RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", "[A-Za-z0-9+/_.=-]+", 6, fold=True),
    Rule("access", "AKIA", "[A-Z0-9]+", 16),
    Rule("hex", "", "[0-9a-f]{24,}"),
    Rule("private_key", "", r"-----BEGIN\x20([A-Z]+\x20)*PRIVATE\x20KEY-----"),
    Rule("code_host", "gh[pousr]_", "[A-Za-z0-9]+", 36),
    Rule("web_token", "", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)
SPANS = "array<struct<kind: string, start: bigint, end: bigint>>"


@lru_cache
def _compiled(rules: tuple[Rule, ...]) -> tuple[Automaton, list[tuple[Automaton, Automaton]]]:
    """The automaton that finds where matches of all rules begin, and for each rule those of its matches and leads."""
    begins = Automaton([r.lead + r.secret for r in rules], [r.fold for r in rules], anywhere=True, backwards=True)
    return begins, [(Automaton([r.lead + r.secret], [r.fold]), Automaton([r.lead], [r.fold])) for r in rules]


def _matches(data: np.ndarray, rules: tuple[Rule, ...]) -> list[tuple[int, int, int]]:
    """(start, rule, end) of every match, in order."""
    begins, walks = _compiled(rules)
    starts = begins.found[begins.states(data[::-1])][::-1]
    found, raw = [], data.tobytes()
    for i, (rule, (whole, lead)) in enumerate(zip(rules, walks)):
        mine, k = np.flatnonzero(starts >> i & 1), 0
        while k < len(mine):
            start = int(mine[k])
            end = whole.longest(raw, start)
            if end - max(start, lead.longest(raw[:end], start)) >= rule.least:
                found.append((start, i, end))
            k = int(np.searchsorted(mine, end))
    return sorted(found)


def spans(texts: pa.Array, rules: tuple[Rule, ...]) -> pa.Array:
    """The secrets in each text, as a column of lists of (kind, start, end)."""
    row, kind, edges = [], [], []
    for first, chunk in textscan.chunks(texts):
        ended = pc.binary_join_element_wise(chunk.cast(pa.large_binary()), *(pa.scalar(x, pa.large_binary()) for x in (b"", bytes([BETWEEN]))))
        _, offsets, raw = ended.buffers()
        at = np.frombuffer(offsets, np.int64)[ended.offset : ended.offset + len(ended) + 1]
        data = np.frombuffer(raw, np.uint8)[at[0] : at[-1]]
        found = _matches(data, rules)
        if not found:
            continue
        start, rule, end = np.array(found).T
        text = np.searchsorted(at - at[0], start, "right") - 1
        # Positions count characters, so bytes that continue one are left out.
        before = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
        origin = before[(at - at[0])[text]]
        row.append(first + text)
        kind.append(rule)
        edges.append(np.stack([before[start] - origin, before[end] - origin]))
    if not row:
        row, kind, edges = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros((2, 0), np.int64)]
    counts = np.bincount(np.concatenate(row), minlength=len(texts))
    start, end = np.concatenate(edges, axis=1)
    names = pa.array([r.kind for r in rules]).take(pa.array(np.concatenate(kind)))
    found = pa.StructArray.from_arrays([names, pa.array(start), pa.array(end)], ["kind", "start", "end"])
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))).astype(np.int32)), found)


def secrets(text: Column, rules: Sequence[Rule] = RULES) -> Column:
    """The secrets in a text: kind, start and end (exclusive) in characters, by start and then in the order of the rules.

    Null and empty texts hold none.
    """
    fixed = tuple(rules)
    return F.arrow_udf(lambda texts: spans(texts, fixed), SPANS)(text)


def find_secrets(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``documents`` with a column ``secrets``, which replaces one of that name."""
    small_batches(documents.sparkSession)
    return documents.withColumn("secrets", secrets(F.col("text"), rules))
