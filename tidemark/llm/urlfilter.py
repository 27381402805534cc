"""Judge web addresses by listed rules and by token combinations that labels associate with bad pages."""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import materialize

MAX_TRAINING_ROWS = 50_000
MAX_RULES = 10_000
SUPPORT = 0.002
LEAST_PAGES = 20
CONFIDENCE = 0.6
BAD = "\tbad"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class ListRule(NamedTuple):
    """``allow`` or ``block`` for a host with its subdomains and all paths with a prefix."""

    verdict: str
    host: str
    path: str


def host(url: Column) -> Column:
    """After the first ``://`` up to a slash, question mark, hash or the end, in ASCII lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _UPPER.lower())


def path(url: Column) -> Column:
    """From the end of the host up to a question mark, hash or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def tokens(host: Column, path: Column) -> Column:
    """Distinct parts of an address: host labels with their words, and path segments without numbers."""
    labels = F.transform(F.split(host, r"[.\-]"), lambda x: F.concat(F.lit("h:"), x))
    parts = F.transform(F.filter(F.split(F.lower(path), r"[^\p{L}\p{N}]+"), lambda x: ~x.rlike(r"^\d*$")), lambda x: F.concat(F.lit("p:"), x))
    return F.array_distinct(F.concat(labels, parts))


def mine(labelled: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE, max_rows: int = MAX_TRAINING_ROWS) -> list[frozenset[str]]:
    """Token combinations that foretell ``bad`` in rows (tokens, bad), without those that a smaller one implies.

    At most ``max_rows`` labelled rows are mined, those with the smallest token hashes, and MAX_RULES rules are kept.
    A rule must hold on LEAST_PAGES pages, however few are labelled.
    """
    rows = labelled.where("bad is not null").orderBy(F.xxhash64("tokens")).limit(max_rows)
    baskets = materialize(rows.select(F.when(F.col("bad"), F.array_append("tokens", F.lit(BAD))).otherwise(F.col("tokens")).alias("items")))
    count = baskets.count()
    if count < LEAST_PAGES:
        return []
    rules = FPGrowth(minSupport=max(support, LEAST_PAGES / count), minConfidence=confidence).fit(baskets).associationRules
    found = rules.where(F.col("consequent")[0] == BAD).orderBy(F.size("antecedent"), F.desc("confidence"), F.desc("support"), "antecedent").limit(MAX_RULES)
    kept: list[frozenset[str]] = []
    for rule in (frozenset(r["antecedent"]) for r in found.collect()):
        if not any(k <= rule for k in kept):
            kept.append(rule)
    return kept


def matches(tokens: Column, rules: list[frozenset[str]]) -> Column:
    """Whether all tokens of some rule occur; an inverted index leads from one token of each rule to the rule."""
    index = defaultdict(list)
    for rule in rules:
        index[min(rule)].append(rule)

    def match(rows: pa.Array) -> pa.Array:
        return pa.array([any(rule.issubset(row) for token in row for rule in index.get(token, ())) for row in rows.to_pylist()], pa.bool_())

    return F.arrow_udf(match, "boolean")(tokens) if rules else F.lit(False)


def judge(pages: DataFrame, labels: DataFrame, listed: list[ListRule]) -> DataFrame:
    """page_id, host, path, rule and verdict of every row of (page_id, url); the longest listed rule wins over mined ones.

    ``labels`` has doc_id, quality and toxic; a page is bad if it is toxic or of no quality.  Nulls are no evidence, and
    a null url has an empty host and path.
    """
    urls = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    urls = urls.withColumn("tokens", tokens(F.col("host"), F.col("path")))
    bad = labels.groupBy(F.col("doc_id").alias("page_id")).agg((F.max("toxic") == 1).alias("toxic"), (F.min("quality") == 0).alias("poor"))
    rules = mine(urls.join(bad, "page_id").select("tokens", F.coalesce(F.col("toxic") | F.col("poor"), "toxic", "poor").alias("bad")))
    rule, verdict = F.lit(None).cast("string"), F.when(matches(F.col("tokens"), rules), "block").otherwise("allow")
    for r in sorted(listed, key=lambda r: len(r.host + r.path)):
        fits = F.endswith(F.concat(F.lit("."), "host"), F.lit(f".{r.host}")) & F.startswith("path", F.lit(r.path))
        rule, verdict = F.when(fits, r.host + r.path).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    return urls.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"))
