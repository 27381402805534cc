"""Find passages that documents share, also where some words differ.

Documents are joined by seeds, runs of words chosen by their hash.  Occurrences of a seed that agree in what follows form
a class, and its first one stands for all, so that a passage in many documents costs few matches for each.  There are four
kinds of classes: all occurrences, those with the same seed behind, those with the same seed almost a whole passage further
on, and those with the same LEAST_WORDS words.  The last kind finds unchanged passages.
Matches of two documents that keep their order are chained, with a
cost for gaps, through a Fenwick tree of best scores.  Chains are then aligned word by word.
"""

from __future__ import annotations

from bisect import bisect_left
from difflib import SequenceMatcher
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm import textscan
from tidemark.llm.storage import in_ranges, materialize, passing_tables

SEED_WORDS = 4
REACH = 38
PARTS = 3
PIECE_WORDS = 32
LEAST_SEEDS = 2
LEAST_WORDS = 50
IDENTITY = 0.8
GAP_COST = 0.15
GIVE_UP = 5
_CHAIN = "array<struct<start: int, end: int, of_start: int, of_end: int>>"
_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("of_start", pa.int32()), ("of_end", pa.int32())])


def _word_hashes(texts: pa.Array) -> pa.Array:
    """Each text as the 32-bit hashes of its words, in one binary value."""
    found = []
    for _, chunk in textscan.chunks(texts):
        words = textscan.scan(chunk)
        short = (words.hash >> np.uint64(32)).astype(np.uint32)
        found += [x.tobytes() for x in np.split(short, np.searchsorted(words.row, np.arange(1, len(chunk))))]
    return pa.array(found, pa.binary())


def seeds(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first word, hash) of the word runs whose smallest word hash is that of their first or last word.

    That is about half of all runs, and never more than SEED_WORDS - 2 in a row are left out.  A run is chosen by its own
    words alone, so changed words beside it don't hide it.  Where one word is repeated, runs also differ by their place in
    the repetition; a text would match itself otherwise.
    """
    at, runs = textscan.windows(rows, hashes, SEED_WORDS)
    if not len(at):
        return at, runs
    order = np.arange(len(at))
    new = np.concatenate(([True], (runs[1:] != runs[:-1]) | (rows[at[1:]] != rows[at[:-1]])))
    runs = textscan.mix(runs + (order - np.maximum.accumulate(np.where(new, order, 0))).astype(np.uint64))
    own = [hashes[np.minimum(at + k, len(hashes) - 1)] for k in range(SEED_WORDS)]
    chosen = np.minimum(own[0], own[-1]) <= np.minimum.reduce(own[1:-1])
    return at[chosen], runs[chosen]


def _find_seeds(part: int, parts: int):
    """Seeds of one part of all hashes, each with the next seed, the last one within REACH words and a hash of LEAST_WORDS words."""
    def find(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 128):
                own = batch.slice(first, 128)
                texts = own.column(1).to_pylist()
                size = np.array([len(x) // 4 for x in texts])
                rows = np.repeat(np.arange(len(size)), size)
                words = np.frombuffer(b"".join(texts), np.uint32).astype(np.uint64)
                at, hashes = seeds(rows, words)
                if not len(at):
                    continue
                row = rows[at]
                last = np.searchsorted(row, row, "right") - 1
                ahead = [hashes[np.minimum(x, last)] for x in (np.arange(1, len(at) + 1), np.searchsorted(at, at + REACH, "right") - 1)]
                here = np.flatnonzero(hashes % np.uint64(parts) == part)
                place = at - (np.cumsum(size) - size)[row]
                up, down = textscan.powers(len(words) + 1)
                total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * up[:-1], dtype=np.uint64)))
                start, end = at[here], np.minimum(at[here] + LEAST_WORDS, len(words))
                whole = textscan.mix((total[end] - total[start]) * down[start])
                cut = place[here] + LEAST_WORDS > size[row[here]]
                yield pa.RecordBatch.from_arrays(
                    [own.column(0).take(pa.array(row[here])), pa.array(place[here].astype(np.int32)), pa.array(hashes[here].view(np.int64)),
                     *(pa.array((x[here] >> np.uint64(32)).astype(np.uint32).view(np.int32)) for x in ahead),
                     pa.array((whole >> np.uint64(32)).astype(np.uint32).view(np.int32), mask=cut)],
                    ["row_id", "at", "seed", "ahead", "far", "whole"])

    return find


def chain(pieces: list[tuple[int, int, int, int, float]]) -> list[tuple[int, int, int, int]]:
    """Disjoint chains of matches as word ranges (start, end, of_start, of_end).

    A piece is a row of matches: the first one's places in both texts, the last one's, and a score.  Pieces come in order.
    A Fenwick tree over the other text's places holds the best chain that ends before each; the cost of a gap is linear,
    so that it splits into a part for each end.
    """
    places = sorted({piece[3] for piece in pieces})
    tree: list[tuple[float, int]] = [(float("-inf"), -1)] * (len(places) + 1)
    score, back = [0.0] * len(pieces), [-1] * len(pieces)
    for i, (x, y, last_x, last_y, own) in enumerate(pieces):
        k, best = bisect_left(places, y), (float("-inf"), -1)
        while k:
            best, k = max(best, tree[k]), k & (k - 1)
        joined = best[0] - GAP_COST * (x + y)
        score[i], back[i] = (joined + own, best[1]) if joined > 0 else (own, -1)
        k = bisect_left(places, last_y) + 1
        end = (score[i] + GAP_COST * (last_x + last_y), i)
        while k < len(tree) and tree[k] < end:
            tree[k] = end
            k += k & -k
    found, used = [], [False] * len(pieces)
    for last in sorted(range(len(pieces)), key=lambda i: -score[i]):
        if used[last]:
            continue
        i = last
        while i >= 0 and not used[i]:
            used[i], first, i = True, i, back[i]
        found.append((pieces[first][0], pieces[last][2] + SEED_WORDS, pieces[first][1], pieces[last][3] + SEED_WORDS))
    return found


def _chains(places: pa.Array) -> pa.Array:
    """Chains of each pair's matches, given as place << 32 | place in the other text.

    Single matches count only if no two are close.
    """
    size = pc.list_value_length(places).to_numpy()
    if not size.sum():
        return pa.array([[]] * len(size), pa.list_(_SPAN))
    pair = np.repeat(np.arange(len(size)), size)
    m = places.flatten().to_numpy()
    m = m[np.lexsort((m, pair))]
    x, y = m >> 32, m & 0xFFFFFFFF
    dx, dy = np.diff(x), np.diff(y)
    # Matches that advance alike in both texts, in steps that are worth their cost, count as one piece.
    apart = (pair[1:] != pair[:-1]) | (dx != dy) | (2 * GAP_COST * dx >= SEED_WORDS) | (x[1:] // PIECE_WORDS != x[:-1] // PIECE_WORDS)
    first = np.concatenate(([0], np.flatnonzero(apart) + 1))
    last = np.append(first[1:], len(m)) - 1
    own = SEED_WORDS * (last - first + 1) - 2 * GAP_COST * (x[last] - x[first])
    pieces = list(zip(x[first].tolist(), y[first].tolist(), x[last].tolist(), y[last].tolist(), own.tolist()))
    edges = np.searchsorted(pair[first], np.arange(len(size) + 1)).tolist()
    names = ("start", "end", "of_start", "of_end")
    found = []
    for b, e in zip(edges, edges[1:]):
        own = chain(pieces[b:e])
        longer = [c for c in own if c[1] - c[0] > SEED_WORDS]
        found.append([dict(zip(names, c)) for c in (longer or own)])
    return pa.array(found, pa.list_(_SPAN))


def _agree(a: np.ndarray, b: np.ndarray) -> int:
    """How many words from the start belong to the passage: as far as equal words outnumber differing ones the most.

    The search ends where GIVE_UP more words differ than agree since the best place.
    """
    n, done, score, best, length = min(len(a), len(b)), 0, 0, 0, 0
    while done < n:
        total = score + np.cumsum(np.where(a[done : done + 256][: n - done] == b[done : done + 256][: n - done], 1, -1))
        top = np.maximum(np.maximum.accumulate(total), best)
        lost = np.flatnonzero(total < top - GIVE_UP)
        seen = total[: lost[0]] if len(lost) else total
        if len(seen) and seen.max() >= best:
            best, length = int(seen.max()), done + len(seen) - int(np.argmax(seen[::-1]))
        if len(lost):
            break
        done, score = done + len(total), int(total[-1])
    return length


def _counted(words: np.ndarray, cycle: int) -> list[int]:
    """Words that also hold how often each was said just before, modulo ``cycle``.

    In a long text that repeats one word, each would else be compared with all the others.
    """
    order = np.arange(len(words))
    new = np.concatenate(([True], words[1:] != words[:-1]))
    return ((words.astype(np.int64) << 31) + (order - np.maximum.accumulate(np.where(new, order, 0))) % cycle).tolist()


def align(a: np.ndarray, b: np.ndarray, span: tuple[int, int, int, int]) -> list[tuple[int, int, int, int, float]]:
    """Widen a chain on both sides as far as the texts agree, and give the share of words that the two passages have in common.

    Where that is below IDENTITY, the chain is split at its widest gap, and again, until the parts agree or are too short.
    """
    s, e, t, f = span
    before, after = _agree(a[:s][::-1], b[:t][::-1]), _agree(a[e:], b[f:])
    s, e, t, f = s - before, e + after, t - before, f + after
    x, y = a[s:e], b[t:f]
    if len(x) == len(y) and (same := float((x == y).mean())) >= IDENTITY:
        return [(s, e, t, f, same)]
    blocks = [m for m in SequenceMatcher(None, *(_counted(z, 1 + max(len(x), len(y)) // 512) for z in (x, y)), autojunk=False).get_matching_blocks() if m.size]
    same = sum(m.size for m in blocks) / max(len(x), len(y))
    if same >= IDENTITY:
        return [(s, e, t, f, same)]
    found, rest = [], [blocks]
    while rest:
        own = rest.pop()
        if not own or (n := own[-1].a + own[-1].size - own[0].a) < LEAST_WORDS:
            continue
        m = own[-1].b + own[-1].size - own[0].b
        same = sum(k.size for k in own) / max(n, m)
        if same >= IDENTITY:
            found.append((s + own[0].a, s + own[0].a + n, t + own[0].b, t + own[0].b + m, same))
        else:
            cut = 1 + max(range(len(own) - 1), key=lambda i: own[i + 1].a - own[i].a + own[i + 1].b - own[i].b - 2 * own[i].size)
            rest += [own[:cut], own[cut:]]
    return found


def _near(words: list[bytes], spans: list[list[dict]], prefix: str, blank: int) -> list[list[bytes]]:
    """For each chain that is not long enough by itself, the LEAST_WORDS words before it, last one first, and those after it."""
    out = []
    for text, own in zip(words, spans):
        text, near = np.frombuffer(text, np.uint32), []
        for c in own:
            if c["end"] - c["start"] >= LEAST_WORDS:
                near.append(b"")
                continue
            start, end = c[prefix + "start"], c[prefix + "end"]
            sides = np.full((2, LEAST_WORDS), blank, np.uint32)
            for side, some in zip(sides, (text[max(0, start - LEAST_WORDS) : start][::-1], text[end : end + LEAST_WORDS])):
                side[: len(some)] = some
            near.append(sides.tobytes())
        out.append(near)
    return out


def _surroundings(words: pa.Array, chains: pa.Array) -> pa.Array:
    return pa.array(_near(words.to_pylist(), chains.to_pylist(), "", 0), pa.list_(pa.binary()))


def _wide_enough(others: pa.Array, chains: pa.Array, near: pa.Array) -> pa.Array:
    """The chains that may be widened to LEAST_WORDS, seen from the words beside them in both texts.

    A chain is dropped only if the search of ``_agree`` ends within these words on both sides and leaves it too short.
    """
    spans = chains.to_pylist()
    a, b = (np.frombuffer(b"".join(x for own in z for x in own), np.uint32).reshape(-1, 2, LEAST_WORDS) for z in (near.to_pylist(), _near(others.to_pylist(), spans, "of_", 1)))
    score = np.cumsum(np.where(a == b, 1, -1), axis=2)
    top = np.maximum(np.maximum.accumulate(score, axis=2), 0)
    lost = np.maximum.accumulate(score < top - GIVE_UP, axis=2)
    best = np.where(lost, -1, score).max(axis=2, initial=0)
    reach = np.where(~lost & (score == best[:, :, None]), np.arange(1, LEAST_WORDS + 1), 0).max(axis=2, initial=0)
    wide = iter(np.where(lost[:, :, -1].all(axis=1), reach.sum(axis=1), LEAST_WORDS).tolist())
    return pa.array([[c for c in own if (n := c["end"] - c["start"]) >= LEAST_WORDS or n + next(wide) >= LEAST_WORDS] for own in spans], pa.list_(_SPAN))


def _outermost(found: set[tuple]) -> list[tuple]:
    """The passages of one pair of texts without those that lie inside another one which agrees as well."""
    left = []
    for p in sorted(found, key=lambda x: (-x[4], x[0] - x[1], x[2])):
        if not any(q[0] <= p[0] and q[1] >= p[1] for q in left):
            left.append(p)
    return sorted(left)


def _aligned(words: pa.Array, others: pa.Array, chains: pa.Array) -> pa.Array:
    out = []
    for a, b, spans in zip(words.to_pylist(), others.to_pylist(), chains.to_pylist()):
        a, b = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
        found = {x for c in spans for x in align(a, b, tuple(c.values())) if x[1] - x[0] >= LEAST_WORDS and x[4] >= IDENTITY}
        out.append([dict(zip(("start", "end", "of_start", "of_end", "identity"), x)) for x in _outermost(found)])
    return pa.array(out, pa.list_(pa.struct([*_SPAN, ("identity", pa.float64())])))


def _links(found: DataFrame) -> DataFrame:
    """(row_id, at, of): the places of earlier texts that each seed is compared with, and whether LEAST_WORDS words are equal there."""
    order = ["row_id", "at"]
    own = Window.partitionBy("seed").orderBy(*order)
    place = F.struct(F.col("row_id").alias("row"), "at")
    again = found.select("*", F.first(place).over(own).alias("of_seed"), F.lead("at").over(own).isNotNull().alias("more"))
    again = again.where("more or row_id <> of_seed.row or at <> of_seed.at")
    kinds = ["ahead", "far", "whole"]
    for kind in kinds:
        again = again.select("*", F.first(place).over(Window.partitionBy("seed", kind).orderBy(*order)).alias(f"of_{kind}"))
    of = F.filter(F.array_distinct(F.array("of_seed", *(f"of_{kind}" for kind in kinds))), lambda x: x["row"] != F.col("row_id"))
    exact = lambda x: F.col("whole").isNotNull() & (x == F.col("of_whole"))
    return again.select("row_id", "at", F.transform(of, lambda x: F.struct(x["row"].alias("row"), x["at"].alias("at"), exact(x).alias("exact"))).alias("of")).where("size(of) > 0")


def _chained(rows: DataFrame) -> DataFrame:
    """(row_id, of_row, chains): the chains of matching seeds of two texts."""
    with passing_tables(rows.sparkSession) as keep:
        texts = rows.select("row_id", "words")
        parts = [keep(_links(texts.mapInArrow(_find_seeds(i, PARTS), "row_id long, at int, seed long, ahead int, far int, whole int"))) for i in range(PARTS)]
        matches = reduce(DataFrame.union, parts).select("row_id", "at", F.explode("of").alias("of"))
        matches = matches.select("row_id", F.col("of.row").alias("of_row"), F.expr("shiftleft(cast(at as long), 32) + of.at").alias("m"), "of.exact")
        pairs = matches.groupBy("row_id", "of_row").agg(F.collect_list("m").alias("m"), F.max("exact").alias("exact")).where((F.size("m") >= LEAST_SEEDS) | F.col("exact"))
        chains = keep(pairs.select("row_id", "of_row", F.arrow_udf(_chains, _CHAIN)("m").alias("chains")).where("size(chains) > 0"))
        # Most chains are common phrases, which a few words on either side tell from passages.
        near = chains.join(texts, "row_id").select("row_id", "of_row", "chains", F.arrow_udf(_surroundings, "array<binary>")("words", "chains").alias("near"))
        both = near.join(texts.selectExpr("row_id as of_row", "words as other"), "of_row")
        return materialize(both.select("row_id", "of_row", F.arrow_udf(_wide_enough, _CHAIN)("other", "chains", "near").alias("chains")).where("size(chains) > 0"))


def shared_passages(documents: DataFrame) -> DataFrame:
    """One row per passage of LEAST_WORDS or more words that an earlier document has too, IDENTITY of its words equal.

    A passage inside another one is left out, unless it agrees better with its earlier document.

    Returns doc_id, start and end (words), of_doc_id, of_start, of_end and identity.  ``of_doc_id`` is the
    earlier document that agrees best.  Null and short texts share nothing; repeated rows do.
    """
    rows = materialize(documents.where("text is not null").select(F.monotonically_increasing_id().alias("row_id"), "doc_id", F.arrow_udf(_word_hashes, "binary")("text").alias("words")))
    chains = _chained(rows)
    # Most texts share nothing; only the others are dealt out again for each part of the pairs.
    used = chains.select("row_id").union(chains.select("of_row")).distinct()
    rows = materialize(rows.join(used, "row_id", "left_semi"))
    others = rows.selectExpr("row_id as of_row", "doc_id as of_doc_id", "words as other")
    kind = _CHAIN.replace("of_end: int", "of_end: int, identity: double")

    def align_some(some: DataFrame) -> DataFrame:
        both = some.join(rows, "row_id").join(others, "of_row")
        return both.select("row_id", "of_row", "doc_id", "of_doc_id", F.explode(F.arrow_udf(_aligned, kind)("words", "other", "chains")).alias("p"))

    # Every pair needs both texts, so a part of the pairs at a time keeps the copies few.
    aligned = in_ranges(chains, "row_id", align_some, materialize)
    own = aligned.groupBy("row_id").agg(F.collect_list(F.struct("doc_id", "p.start", "p.end", "of_doc_id", "p.of_start", "p.of_end", "p.identity", "of_row")).alias("all"))
    best = F.filter("all", lambda p: ~F.exists("all", lambda q: _replaces(q, p)))
    return own.select(F.inline(best)).drop("of_row")


def _replaces(q: Column, p: Column) -> Column:
    """Whether passage ``q`` holds all of ``p`` and agrees as well; of two equally good ones the earlier document's stays."""
    rank = [F.struct(x["identity"], x["end"] - x["start"], -x["of_row"], -x["of_start"]) for x in (q, p)]
    return (q["start"] <= p["start"]) & (q["end"] >= p["end"]) & (q["identity"] >= p["identity"]) & (rank[0] > rank[1])
