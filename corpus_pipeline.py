"""From raw documents to packed training sequences.

Each stage reads what its predecessor kept. ``run`` writes every stage's
result to the shared scratch folder before the next one starts, so a lost
executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from workledger.llm.mixing import remix
from workledger.llm.packing import pack_documents
from workledger.llm.quality import fit_quality, keep_quality
from workledger.llm.simhash import one_per_group
from workledger.llm.toxicity import fit_toxicity, keep_civil
from workledger.sources.storage import scratch_path


def quality_filter(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents of low quality."""
    return keep_quality(docs, fit_quality(docs, spark.read.parquet(f"{root}/labels.parquet")))


def toxicity_filter(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop toxic documents."""
    return keep_civil(docs, fit_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet")))


def near_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return one_per_group(docs)


def source_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks for."""
    return remix(docs)


def packing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place all tokens in sequences of fixed length."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", quality_filter),
    ("toxicity", toxicity_filter),
    ("near-duplicates", near_dedup),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of ``root`` and return the last one's result."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
