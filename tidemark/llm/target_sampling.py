"""Draws the documents that look most like a target collection.

Every run of a few words is a feature, counted in hashed buckets over all
documents and over the target.  A document's weight is the sum of its features'
log ratios; random noise of the Gumbel kind on top makes the best scores an
importance sample without replacement.

Features come straight from a regular expression that may match overlapping
spans, over text whose words stand one space apart.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from operator import methodcaller

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.text import written
from tidemark.operators.ordering import with_position

#: Bytes of a word (digits, letters and everything beyond ASCII) in lower case; others are a space.
WORD_BYTES = bytes(
    ord(chr(b).lower()) if chr(b).isascii() and chr(b).isalnum() else b if b > 127 else 32 for b in range(256)
)


def spans(size: int) -> regex.Pattern:
    """Finds ``size`` whole words in a row, if matches may overlap."""
    return regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}(?![^ ])" % (size - 1))


def hashed_features(docs: DataFrame, doc_id: str, text: str, longest: int, buckets: int) -> DataFrame:
    """``doc_id, n_words, features``: the bucket of every run of 1 to ``longest`` words."""
    patterns = [spans(size) for size in range(1, longest + 1)]
    found = methodcaller("group")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                words, features, ends = [], [], [0]
                for value in part.column(1).to_pylist():
                    line = b" ".join((value or "").encode().translate(WORD_BYTES).split())
                    words.append(line.count(b" ") + 1 if line else 0)
                    hashes = [zlib.crc32(run) for p in patterns for run in map(found, p.finditer(line, overlapped=True))]
                    features.append(np.array(hashes, np.int64) % buckets)
                    ends.append(ends[-1] + len(hashes))
                values = pa.array(np.concatenate(features).astype(np.int32))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(words, pa.int64()), lists], ["doc_id", "n_words", "features"])

    fields = [T.StructField("doc_id", docs.schema[doc_id].dataType), T.StructField("n_words", T.LongType()), T.StructField("features", T.ArrayType(T.IntegerType()))]
    return docs.select(doc_id, text).mapInArrow(scan, T.StructType(fields))


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features fall into each bucket; ``buckets`` numbers reach the driver."""
    counts = np.zeros(buckets)
    for row in features.select(F.explode("features").alias("bucket")).groupBy("bucket").count().collect():
        counts[row.bucket] = row["count"]
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket 1000 times the log of its share in the target over that in the documents."""
    ours, theirs, n = documents.sum(), target.sum(), len(target)
    pairs = zip(documents.tolist(), target.tolist(), strict=True)
    return np.array([math.floor(1000 * math.log((t + 1) * (ours + n) / ((s + 1) * (theirs + n)))) for s, t in pairs], np.int64)


def sample_like(
    docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 2, buckets: int = 10_000, least_words: int = 20,
    seed: str = "2024", doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every document.

    ``percent`` of the documents with ``least_words`` words are drawn, those with the
    highest scores; ties go to smaller ids.  ``rank`` counts them from 1 and is null
    for the rest.  The noise depends on ``seed`` and the id alone, so reruns
    agree.  Null texts have no features, a null id counts as an empty one and comes
    last, repeated rows are drawn on their own, other columns are ignored, and no
    documents give no rows.  An empty target favours nothing but rare features.
    """
    features = written(hashed_features(docs, doc_id, text, longest, buckets), "features")
    gains = bucket_gains(bucket_counts(features, buckets), bucket_counts(hashed_features(target, target.columns[0], text, longest, buckets), buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("features")
            sums = np.append(0, np.cumsum(gains[lists.flatten().to_numpy()]))
            ends = np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
            columns = [batch.column("doc_id"), batch.column("n_words"), pa.array(np.diff(ends), pa.int64()), pa.array(np.diff(sums[ends]), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    fields = [features.schema["doc_id"], *(T.StructField(n, T.LongType()) for n in ("n_words", "n_features", "weight"))]
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    scored = features.mapInArrow(weigh, T.StructType(fields)).select(
        "doc_id", "n_features", "weight", (F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))).alias("score"),
        (F.col("n_words") >= least_words).alias("_fit"),
    )
    drawn = features.filter(F.col("n_words") >= least_words).count() * percent // 100
    placed = with_position(scored, [F.col("_fit").desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last()], "_place")
    return placed.select("doc_id", "n_features", "weight", "score", F.when(F.col("_place") <= drawn, F.col("_place")).alias("rank"))
