"""Score texts for abuse with a learned lexicon that also catches misspelled terms.

The lexicon (whole words, and stems that take endings) is learned from labelled documents.  One automaton, the
intersection of the lexicon's trie with Levenshtein automata of distance one, reads every word.  A hit's neighbourhood
tells quotation from abuse, and a logistic model weighs the kinds of hits.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import textscan
from tidemark.llm.storage import materialize

MAX_TRAINING_ROWS = 10_000
MAX_TERMS = 2_000
MIN_ODDS = 20.0
STEM_LENGTHS = (4, 5, 6)
FUZZY_LENGTH = 5
CONTEXT_BYTES = 48
FEATURES = ("plain_exact", "quoted_exact", "plain_misspelled", "quoted_misspelled")
PRIOR = np.array([1.0, 0.25, 0.8, 0.2])
NOTHING_KNOWN = np.array([-30.0] + [0.0] * len(FEATURES))
SCORE_TYPE = "struct<score: double, hits: int, quoted: int>"
_OPENS_QUOTE = re.compile(r"[\"“„«‘][^\"”»’]*$|\b(?:said|says|wrote|quote[ds]?|called|the words?|the term)\b[^.!?]*$", re.I)
_CLOSES_QUOTE = re.compile(r"^[^\"“„«‘]*[\"”»’]|^[^.!?]*\b(?:said|says|wrote|he quoted|is an insult|is a slur)\b", re.I)


@dataclass(frozen=True)
class Automaton:
    """A table-driven automaton over bytes; ``accepts`` is 2 for a term, 1 for one edit away, else 0."""

    symbol: np.ndarray
    steps: np.ndarray
    accepts: np.ndarray

    def match(self, words: textscan.Words) -> np.ndarray:
        """How each word is accepted, all words advancing together byte by byte."""
        found = np.zeros(len(words.start), np.int8)
        active, state, at = np.arange(len(words.start)), np.ones(len(words.start), np.int32), words.start
        while len(active):
            state = self.steps[state, self.symbol[words.data[at]]]
            at = at + 1
            ended = at == words.end[active]
            found[active[ended]] = self.accepts[state[ended]]
            going = ~ended & (state != 0)
            active, state, at = active[going], state[going], at[going]
        return found


def build_automaton(terms: list[str]) -> Automaton:
    """Determinise trie positions with up to one edit; a term ending in ``*`` is a stem and needs an exact start."""
    nodes: list[dict[int, int]] = [{}]
    ends, stems, fuzzy = set(), set(), [False]
    for term in terms:
        node, text = 0, term.rstrip("*").encode()
        for byte in text:
            if byte not in nodes[node]:
                nodes[node][byte] = len(nodes)
                nodes.append({})
                fuzzy.append(False)
            node = nodes[node][byte]
            fuzzy[node] |= not term.endswith("*") and len(text) >= FUZZY_LENGTH
        (stems if term.endswith("*") else ends).add(node)
    fuzzy[0] = any(fuzzy)
    letters = sorted({byte for node in nodes for byte in node})
    symbol = np.zeros(256, np.int16)
    symbol[letters] = np.arange(1, len(letters) + 1)

    def closed(states: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        """Add what is reached by leaving out a letter of the term; an edit is pointless where none is spent."""
        more = {(child, 1) for node, edits in states if not edits for child in nodes[node].values() if fuzzy[child]}
        states = states | more
        return frozenset(s for s in states if not (s[1] and (s[0], 0) in states))

    start = closed({(0, 0)})
    seen, queue, steps, accepts = {frozenset(): 0, start: 1}, [start], [[0] * (len(letters) + 1)], [0, 0]
    while queue:
        states, row = queue.pop(0), []
        if any(edits == 0 and node in stems for node, edits in states):
            steps.append([seen[states]] * (len(letters) + 1))
            continue
        for byte in (None, *letters):
            reached = {(nodes[node][byte], edits) for node, edits in states if byte in nodes[node] and (not edits or fuzzy[nodes[node][byte]])}
            reached |= {(node, 1) for node, edits in states if not edits and fuzzy[node]}
            reached |= {(child, 1) for node, edits in states if not edits for child in nodes[node].values() if fuzzy[child]}
            target = closed(reached)
            if target not in seen:
                seen[target] = len(seen)
                queue.append(target)
                exact = any(not edits and node in ends | stems for node, edits in target)
                near = any(edits and node in ends and fuzzy[node] for node, edits in target)
                accepts.append(2 if exact else int(near))
            row.append(seen[target])
        steps.append(row)
    return Automaton(symbol, np.array(steps, np.int32), np.array(accepts, np.int8))


@dataclass(frozen=True)
class ToxicityModel:
    """The learned lexicon's automaton, hashes of ordinary words that merely resemble a term, and feature weights."""

    terms: tuple[str, ...]
    automaton: Automaton
    ordinary: np.ndarray
    weights: np.ndarray

    def features(self, texts: pa.Array) -> np.ndarray:
        """Counts of the four kinds of hits in each text."""
        counts = np.zeros((len(texts), len(FEATURES)))
        for first, chunk in textscan.chunks(texts):
            words = textscan.scan(chunk)
            kind = self.automaton.match(words)
            kind[(kind == 1) & np.isin(words.hash, self.ordinary)] = 0
            for i in np.flatnonzero(kind):
                left, right = (bytes(words.data[a:b]).decode("utf-8", "ignore") for a, b in (
                    (max(0, words.start[i] - CONTEXT_BYTES), words.start[i]), (words.end[i], words.end[i] + CONTEXT_BYTES)))
                quoted = bool(_OPENS_QUOTE.search(left.rpartition("\n")[2]) and _CLOSES_QUOTE.search(right.partition("\n")[0]))
                counts[first + words.row[i], 2 * (kind[i] == 1) + quoted] += 1
        return counts

    def probability(self, counts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_inputs(counts) @ self.weights, -30, 30)))


def _inputs(counts: np.ndarray) -> np.ndarray:
    """A constant, all hits as PRIOR weighs their kinds, and the kinds that may deviate from that weight."""
    return np.column_stack([np.ones(len(counts)), np.minimum(np.log2(1 + counts @ PRIOR), 3), np.minimum(np.log2(1 + counts[:, 1:]), 3)])


def _fit(counts: np.ndarray, toxic: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Ridge logistic regression by Newton steps."""
    x, weights = _inputs(counts), np.zeros(len(FEATURES) + 1)
    ridge = penalty * np.diag([0.01] + [1.0] * len(FEATURES))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (toxic - p) - ridge @ weights)
    return weights


def _terms(rows: DataFrame) -> DataFrame:
    """Every word of the texts and its stems, as ``term``, with the word before it."""
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}\p{M}\p{N}]+"), lambda w: F.length(w) >= 3)
    used = rows.select(words.alias("w")).select(F.explode(F.arrays_zip("w", F.concat(F.array(F.lit("")), "w").alias("b"))).alias("u"))
    stems = [F.when(F.length("u.w") >= n, F.concat(F.substring("u.w", 1, n), F.lit("*"))) for n in STEM_LENGTHS]
    return used.where("u.w is not null").select("u.b", F.explode(F.array(F.col("u.w"), *stems)).alias("term")).where("term is not null")


def find_terms(rows: DataFrame, least: int) -> DataFrame:
    """Terms that toxic texts use in ``least`` or more contexts, and how often clean texts use them.

    Contexts count instead of texts, so that the words of one much-copied toxic text don't look like abuse.
    """
    toxic = _terms(rows.where("toxic = 1")).distinct().groupBy("term").agg(F.count("*").alias("contexts")).where(F.col("contexts") >= least)
    clean = _terms(rows.where("toxic = 0")).join(toxic.select("term"), "term", "left_semi").groupBy("term").agg(F.count("*").alias("clean"))
    return toxic.join(clean, "term", "left").na.fill(0, ["clean"])


def train(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Learn lexicon and weights from at most ``max_rows`` labelled documents, those with the smallest hash of their id.

    ``documents`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1); rows with nulls are not used.  Without
    usable labels of both kinds, or without terms that tell them apart, nothing speaks against a text and all score near 0.
    """
    chosen = (labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    rows = (documents.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("toxic", "text").dropDuplicates())
    rows = materialize(rows)
    toxic, total = rows.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    odds = (F.col("contexts") + 0.5) / (toxic + 1) / ((F.col("clean") + 0.5) / (total - toxic + 1))
    found = find_terms(rows, max(3, toxic // 200)).where((odds >= MIN_ODDS) & (F.length("term") >= 4))
    terms = choose_terms({r["term"]: r["contexts"] for r in found.orderBy(F.desc("contexts"), "term").limit(MAX_TERMS).collect()})
    automaton = build_automaton(terms)

    def resembling(batches):
        for batch in batches:
            for _, chunk in textscan.chunks(batch.column(0)):
                words = textscan.scan(chunk)
                yield pa.RecordBatch.from_arrays([pa.array(np.unique(words.hash[automaton.match(words) == 1]).view(np.int64))], ["hash"])

    # At most a few hundred words lie within one edit of a term, so this set is bounded by the lexicon.
    ordinary = rows.where("toxic = 0").select("text").mapInArrow(resembling, "hash long")
    ordinary = np.array([r["hash"] for r in ordinary.distinct().collect()], np.int64).view(np.uint64)
    model = ToxicityModel(tuple(terms), automaton, ordinary, NOTHING_KNOWN)
    counts = F.arrow_udf(lambda texts: pa.array(list(model.features(texts)), pa.list_(pa.float64())), "array<double>")
    sample = rows.select("toxic", counts("text").alias("x")).collect()
    if not terms or not 0 < toxic < total:
        return model
    return replace(model, weights=_fit(np.array([r["x"] for r in sample]), np.array([r["toxic"] for r in sample])))


def choose_terms(contexts: dict[str, int]) -> list[str]:
    """Keep a stem only if no single word explains it, as long as it can be, and words only if no kept stem covers them."""
    words = [t for t in contexts if not t.endswith("*")]
    kept: list[str] = []
    for stem in sorted((t for t in contexts if t.endswith("*")), key=len):
        start = stem[:-1]
        explained = any(w.startswith(start) and contexts[w] >= 0.7 * contexts[stem] for w in words)
        if not explained and not any(start.startswith(k[:-1]) or k.startswith(start) for k in kept):
            alike = [t for t in contexts if t.endswith("*") and t.startswith(start) and contexts[t] >= 0.9 * contexts[stem]]
            kept.append(max(alike, key=len))
    return sorted(kept + [w for w in words if not any(w.startswith(k[:-1]) for k in kept)])


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score a text column: the probability of abuse, the hits and how many of them stand in quotations.

    Null and empty texts have no hits and get the score of a text without any.
    """

    def score(texts: pa.Array) -> pa.Array:
        counts = model.features(texts)
        return pa.StructArray.from_arrays(
            [pa.array(model.probability(counts)), pa.array(counts.sum(1).astype(np.int32)), pa.array(counts[:, 1::2].sum(1).astype(np.int32))],
            ["score", "hits", "quoted"])

    return F.arrow_udf(score, SCORE_TYPE)(text)
