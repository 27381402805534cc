"""Jobs over the document, page and vector tables: ``job(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import collocations, decontaminate, importance, linededup, nearest, packing, passages, repeats, resample, secretscan, similar, toxicity, urlfilter

TOXIC_FROM = 0.5
SCRAP_CUT = 300
#: Hosts and path prefixes that the operators list by hand; the longest that fits an address decides.
LISTED_URLS = [
    urlfilter.ListRule("allow", "org", "/"),
    urlfilter.ListRule("block", "example.org", "/es/"),
    urlfilter.ListRule("block", "example.org", "/en/1"),
    urlfilter.ListRule("allow", "com", "/fr/"),
    urlfilter.ListRule("block", "com", "/de/"),
]


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def _held_out(doc_id: Column) -> Column:
    """A fifth of the ids, by their checksum; labels of the others may be learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page's address, by listed rules first and mined token combinations else."""
    return urlfilter.judge(_table(spark, base_dir, "pages"), _table(spark, base_dir, "labels"), LISTED_URLS)


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector id."""
    return nearest.nearest(_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens; the tokenizer's files lie in the folder TOKENIZER_DIR."""
    return packing.pack(_table(spark, base_dir, "documents"), os.environ["TOKENIZER_DIR"])


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without later copies of repeated runs of lines, and how many lines each lost."""
    return linededup.dedup_lines(_table(spark, base_dir, "documents"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The class of similar documents that each document belongs to."""
    return similar.join_similar(_table(spark, base_dir, "documents"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold benchmark questions, literally or with other numbers, names or units."""
    return decontaminate.leaks(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def repeated_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that also start elsewhere, as counts and a checksum."""
    cut = repeats.cut_repeats(_table(spark, base_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def shared_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of 50 or more words that an earlier document has too, also with some words changed."""
    return passages.shared_passages(_table(spark, base_dir, "documents"))


def _toxicity(documents: DataFrame, labels: DataFrame) -> Column:
    model = toxicity.train(documents, labels.where(~_held_out(F.col("doc_id"))))
    return toxicity.toxicity(F.col("text"), model)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document for abuse; a fifth of the ids is held out from learning, to measure the model on."""
    documents = _table(spark, base_dir, "documents")
    scored = documents.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), _toxicity(documents, _table(spark, base_dir, "labels")).alias("t"))
    return scored.select("doc_id", "held_out", "t.score", (F.col("t.score") >= TOXIC_FROM).cast("int").alias("predicted"), "t.hits", "t.quoted")


def resampled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four fifths of all documents drawn for their likeness to those labelled as good."""
    documents, labels = _table(spark, base_dir, "documents"), _table(spark, base_dir, "labels")
    return resample.resample(documents, resample.good_texts(documents, labels.where("quality = 1")))


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(_table(spark, base_dir, "documents"))


def benchmark_like_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents, a tenth of them ranked: those drawn for their likeness to the benchmark's texts."""
    return importance.draw(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document holds passwords, keys or tokens, with counts and a checksum of the three basic kinds."""
    found = secretscan.find_secrets(_table(spark, base_dir, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    kinds = ["assign", "access", "hex"]
    counts = [F.size(F.array_remove(F.transform("secrets", lambda x: x["kind"] == F.lit(kind)), False)).cast("long").alias(f"n_{kind}") for kind in kinds]
    basic = F.filter("secrets", lambda x: x["kind"].isin(kinds))
    return found.select("doc_id", *counts, F.sha2(_span_list(basic), 256).alias("base_sha256"), _span_list(F.col("secrets")).alias("spans"))


def without_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that the toxicity model rejects."""
    return docs.where(_toxicity(docs, _table(spark, base_dir, "labels"))["score"] < TOXIC_FROM)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut later copies of runs of lines, and drop the documents that consisted of little else.

    What is left of a near copy is a scrap that no later stage could tell from a text of its own.  So a document goes if
    SCRAP_CUT or more characters were cut and they were over three quarters of it; short ones with a common heading stay.
    """
    cut = linededup.dedup_lines(docs.withColumn("_length", F.length("text")))
    left = F.length(F.trim("text"))
    scrap = (F.col("_length") - left >= SCRAP_CUT) & (4 * left < F.col("_length"))
    cut = cut.where(F.coalesce((F.col("n_removed") == 0) | ((left > 0) & ~scrap), F.lit(True)))
    return cut.select(*docs.columns).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def without_similar(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each class of similar ones."""
    return similar.drop_similar(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that hold benchmark questions."""
    return decontaminate.drop_leaks(docs, _table(spark, base_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack(docs, os.environ["TOKENIZER_DIR"])
