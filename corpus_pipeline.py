"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and returns the documents it keeps; its
result is written as Parquet and read again before the next stage, so a failed
run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import jobs, mixing, near_copies, novel_secrets, packing, perplexity
from tidemark.llm.text import written


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the text rules and their language's perplexity band."""
    judged = perplexity.quality_verdicts(docs)
    return judged.filter("kept").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are within 3 bits."""
    return near_copies.without_near_copies(docs, shingle=3, radius=3)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document, with passwords, keys and tokens masked."""
    return novel_secrets.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the source weights ask for, shuffled within shards."""
    return mixing.Mix(docs).documents()


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all pieces and their places in sequences of 4096."""
    return packing.pack_documents(docs, jobs.tokenizer_file(), with_ids=True)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_copies),
    ("secret scans", hide_secrets),
    ("source mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
