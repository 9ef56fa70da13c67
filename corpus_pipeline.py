"""Preparation of a training corpus: from raw documents to packed token sequences.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is written to
shared storage before the next stage reads it. All stages but the last keep the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.llm import jobs
from starcast.llm.exact_dedup import drop_exact_copies
from starcast.llm.mixing import mix
from starcast.llm.packing import pack
from starcast.llm.simhash_dedup import drop_near_copies
from starcast.llm.toxicity import drop_toxic
from starcast.runtime import materialize


def clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops toxic documents."""
    return drop_toxic(docs, jobs.toxicity_model(spark, folder))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each text."""
    return drop_exact_copies(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return drop_near_copies(docs, jobs.SHINGLE_WORDS, jobs.MAX_BITS)


def balance(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats documents of small sources, up to twice, and leaves none out."""
    return mix(docs, max_repeats=2.0).select("doc.*")


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the corpus into sequences of 1024 tokens."""
    return pack(docs, jobs.TOKENIZER, length=1024)


STAGES = [
    ("toxicity", clean),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_similar),
    ("source_mixing", balance),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on ``<folder>/documents.parquet``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
