"""Corpus jobs over a folder of tables: ``documents``, ``benchmark``, ``pages``, ``labels``, ``embeddings``.

Each function takes a session and the folder and returns the job's whole result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import kd_shards, mixing, near_copies, novel_secrets, packing, part_codes, perplexity, prefix_forest, sentence_spans, site_tree, target_sampling, toxicity

#: Names the folder with tokenizer files; it has to exist on every executor.
TOKENIZER_DIR = "TOKENIZER_DIR"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ[TOKENIZER_DIR], name)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics, perplexity and the quality verdict of every document."""
    return perplexity.quality_verdicts(_table(spark, folder, "documents"), keep=["doc_id"])


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in a sequence of 4096 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file())


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix with source weights 5, 2, 1 takes of every document, and into which shards."""
    return mixing.Mix(_table(spark, folder, "documents")).taken()


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return site_tree.main_text(_table(spark, folder, "pages"), keep=["page_id", "url"])


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; a third of the ids is never trained on."""
    docs = _table(spark, folder, "documents")
    held_out = lambda c: F.coalesce(F.crc32(F.col(c).cast("string").cast("binary")) % 3 == 1, F.lit(False))
    labels = _table(spark, folder, "labels").filter(~held_out("doc_id")).select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score_toxicity(docs, toxicity.train(docs, labels))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of near-equal bytes, each close in language, source, size and id."""
    dimensions = {
        "id": F.col("doc_id"), "length": F.log1p(F.length("text")), "lang": kd_shards.text_rank(F.col("lang")),
        "source": kd_shards.text_rank(F.col("source")),
    }
    shards = kd_shards.shard_documents(_table(spark, folder, "documents"), dimensions, shards=16)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = _table(spark, folder, "embeddings")
    return prefix_forest.nearest(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, by kind and place."""
    found = _table(spark, folder, "documents").select("doc_id", novel_secrets.find_secrets(F.col("text")).alias("f"))
    return found.select("doc_id", "f.n_assign", "f.n_access", "f.n_hex", "f.base_sha256", "f.spans")


def repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the sentence runs that an earlier one holds already."""
    return sentence_spans.remove_repeated_spans(_table(spark, folder, "documents"), keep=["doc_id", "text"])


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_copies.near_copies(_table(spark, folder, "documents"), shingle=3, radius=3)


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector as eight codebook indexes, with its error."""
    return part_codes.compress_vectors(_table(spark, folder, "embeddings"))


def benchmark_like(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts by single words, and the tenth drawn by it."""
    return target_sampling.sample_like(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), percent=10, longest=1)
