"""Substring deduplication by sliding runs of sentences.

Every run of consecutive sentences is hashed and the hashes meet across all
documents.  The first occurrence of a run stays; sentences that any later
occurrence covers are removed, so a passage shared by many documents survives
once, and partial overlaps are cut where they begin and end.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import drop_clashes, written

#: A sentence with its end marks and the white space behind it.
_SENTENCE = re.compile(r"[^.!?\n]*(?:[.!?]+(?=\s|$)|\n|[.!?]+|$)\s*")


def sentences(text: str) -> list[str]:
    """Pieces that join to ``text`` again, each a sentence or line with its spacing."""
    return [m[0] for m in _SENTENCE.finditer(text) if m[0]]


def runs(text: str, least: int, words: int) -> Iterator[tuple[bytes, int, int]]:
    """(hash, first sentence, number of sentences) of runs that stand for all others.

    A run has at least ``least`` sentences and ``words`` words; blank lines are no
    sentences.  For each sentence there is the shortest run that starts with it and the
    shortest that ends with it.  Every longer run is made of these, so whatever a
    repeated longer one covers, they cover too.
    """
    parts = [" ".join(s.split()) for s in sentences(text)]
    spoken = [i for i, part in enumerate(parts) if part]
    said = [parts[i] for i in spoken]
    total = [0, *accumulate(part.count(" ") + 1 for part in said)]
    starting = ((a, max(bisect_left(total, total[a] + words), a + least)) for a in range(len(said)))
    ending = ((min(bisect_right(total, total[b] - words) - 1, b - least), b) for b in range(1, len(said) + 1))
    for a, b in {*starting, *ending}:
        if 0 <= a < b <= len(said):
            yield xxhash.xxh3_128_digest("\n".join(said[a:b])), spoken[a], spoken[b - 1] - spoken[a] + 1


def remove_repeated_spans(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least: int = 2, words: int = 12, keep: list[str] | None = None
) -> DataFrame:
    """``docs`` with later copies of repeated runs cut out of ``text``.

    Adds ``n_sentences``, ``n_removed`` and ``removed_words``.  A run has at
    least ``least`` sentences and ``words`` words; the first occurrence is that with
    the smallest doc_id (nulls last), then the earliest in the text.  Rows
    equal in id and text are one document and are cut alike.  Null and empty
    texts stay as they are.  ``keep`` names the columns to return (default: all).
    """
    added = ["n_sentences", "n_removed", "removed_words", "_row", "_cuts", "_cut_row", "_cut_doc"]
    row = F.xxhash64(doc_id, text)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            out = [(h, d, r, i, n) for d, r, t in zip(ids, rows, batch.column(2)) for h, i, n in runs(t.as_py() or "", least, words)]
            columns = zip(*out) if out else [()] * 5
            kinds = [pa.binary(), *[pa.int64()] * 2, *[pa.int32()] * 2]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["hash", "doc", "row", "at", "n"])

    found = docs.select(F.col(doc_id).cast("long"), row, text).mapInArrow(find, "hash binary, doc long, row long, at int, n int")
    found = written(found, "runs")
    # Nulls last: a struct of "is it null" and the id orders them behind all ids.
    place = F.struct(F.col("doc").isNull().alias("none"), "doc", "row", "at")
    repeated = found.groupBy("hash").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("times")).filter("times > 1")
    repeated = written(repeated.select(F.col("hash").alias("_h"), F.col("first.row").alias("_r"), F.col("first.at").alias("_a")), "repeated-runs")
    later = found.join(repeated, F.col("hash") == F.col("_h")).filter("row <> _r or at <> _a")
    cuts = later.groupBy(F.col("row").alias("_cut_row"), F.col("doc").alias("_cut_doc")).agg(F.collect_set(F.struct("at", "n")).alias("_cuts"))
    cuts = written(cuts, "cuts")

    @F.pandas_udf("text string, n_sentences int, n_removed int, removed_words int")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for t, covered in zip(texts, spans):
            parts = sentences(t or "")
            if covered is None or not len(covered):
                rows.append((t, len(parts), 0, 0))
                continue
            gone = np.zeros(len(parts), bool)
            for span in covered:
                gone[span["at"] : span["at"] + span["n"]] = True
            left = "".join(p for p, g in zip(parts, gone) if not g)
            rows.append((left, len(parts), int(gone.sum()), sum(len(p.split()) for p, g in zip(parts, gone) if g)))
        return pd.DataFrame(rows, columns=["text", "n_sentences", "n_removed", "removed_words"])

    names = [c for c in (keep or docs.columns) if c not in added]
    source = drop_clashes(docs, added).withColumn("_row", row)
    same = (F.col("_row") == F.col("_cut_row")) & F.col(doc_id).cast("long").eqNullSafe(F.col("_cut_doc"))
    joined = source.join(cuts, same, "left").withColumn("_new", cut(F.col(text), F.col("_cuts")))
    columns = [F.col("_new.text").alias(text) if c == text else F.col(f"`{c}`") for c in names]
    return joined.select(*columns, "_new.n_sentences", "_new.n_removed", "_new.removed_words")
