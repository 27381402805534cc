"""Prepare a training corpus: each stage reads what the one before it wrote to the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import queries
from tidemark.llm.storage import materialize

STAGES = [
    ("toxicity", queries.without_toxic),
    ("line dedup", queries.without_repeated_lines),
    ("n-gram Jaccard join", queries.without_similar),
    ("benchmark decontamination", queries.without_benchmark),
    ("best-fit packing", queries.packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
