"""Compresses vectors to one short code per part, with small codebooks.

Vectors become integers and are cut into equal parts.  Each part position has a
codebook, fitted in rounds: every part joins its nearest entry, and each entry
moves to the mean of its parts.  Only different parts are compared, with their
counts.  Sorted, they are the leaves of a trie; a depth-first walk adds up the
distances to all entries dimension by dimension, and parts that begin alike share
the sums of what they have in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import written

#: Components lie within this bound, so that squared distances fit into 64 bits.
BOUND = 2**27


def nearest_entries(parts: np.ndarray, entries: np.ndarray, together: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry (the lowest on ties) and its squared distance.

    ``parts`` are different rows in lexicographic order.  A branch with at most
    ``together`` leaves is finished in one step instead of being walked down.
    """
    n, width = parts.shape
    index, distance = np.zeros(n, np.int64), np.zeros(n, np.int64)
    stack = [(0, n, 0, np.zeros(len(entries), np.int64))] if n and width else []
    while stack:
        low, high, depth, shared = stack.pop()
        values = parts[low:high, depth]
        starts = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
        leaves = np.diff(np.append(starts, high - low))
        sums = shared + (values[starts, None] - entries[:, depth]) ** 2
        few = leaves <= together
        rows = low + np.flatnonzero(np.repeat(few, leaves))
        rest = parts[rows, depth + 1 :]
        whole = np.repeat(sums[few], leaves[few], axis=0)
        for at in range(width - depth - 1):
            whole += (rest[:, at, None] - entries[:, depth + 1 + at]) ** 2
        index[rows] = whole.argmin(1)
        distance[rows] = whole.min(1)
        stack += [(low + starts[c], low + starts[c] + leaves[c], depth + 1, sums[c]) for c in np.flatnonzero(~few)[::-1]]
    return index, distance


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _entry_sums(parts: DataFrame, books: np.ndarray) -> np.ndarray:
    """Per part position and entry: the sum of its parts, and last their number."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            positions, rows, weights = batch.column(0).to_numpy(), _matrix(batch.column(1)), batch.column(2).to_numpy()
            order = np.lexsort((*rows.T[::-1], positions))
            positions, rows, weights = positions[order], rows[order], weights[order]
            sums = np.zeros((len(books), books.shape[1], rows.shape[1] + 1), np.int64)
            for position in np.unique(positions):
                some = slice(*np.searchsorted(positions, [position, position + 1]))
                index, _ = nearest_entries(rows[some], books[position])
                np.add.at(sums[position], index, np.column_stack([rows[some], np.ones_like(index)]) * weights[some, None])
            places = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(sums.ravel()[places])], ["place", "total"])

    # One row per number in the codebooks comes back, whatever the input holds.
    totals = parts.mapInArrow(add, "place long, total long").groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    sums = np.zeros((*books.shape[:2], books.shape[2] + 1), object)
    for row in totals.collect():
        sums.flat[row.place] = int(row.total)
    return sums


def fit_codebooks(parts: DataFrame, books: np.ndarray, rounds: int) -> np.ndarray:
    """Codebooks after ``rounds``, from different parts (position, part, count)."""
    for _ in range(rounds):
        sums = _entry_sums(parts, books)
        used = sums[:, :, -1] > 0
        books = books.copy()
        books[used] = (sums[used][:, :-1] // sums[used][:, -1:]).astype(np.int64)
    return books


def compress_vectors(
    vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
    vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256`` of every vector.

    Component x becomes floor(scale * x).  Each codebook starts with the parts of
    the ``entries`` smallest ids (fewer vectors: fewer entries) and is fitted in
    ``rounds``.  ``code`` has two hex digits per part, ``error`` is the squared
    distance to the entries, ``label_error`` its sum over the vector's label (nulls
    together).  Vectors that are null or hold null or non-finite components are left
    out.  Vectors shorter than the longest count as filled up with zeros; integers
    beyond 2**27 count as that.  Repeated rows count as often as they come, null ids
    come last, other columns are ignored, and no vectors give no rows.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(BOUND))), F.lit(float(-BOUND))))
    kept = vectors.filter(F.col(vector).isNotNull() & finite).select(
        F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), F.transform(vector, whole).alias("v")
    )
    kept = written(kept, "vectors")
    width = -(-(kept.agg(F.max(F.size("v"))).first()[0] or 0) // parts)
    kept = kept.withColumn("v", F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.lit(parts * width) - F.size("v"))))
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "v").limit(entries).collect()
    books = np.array([r.v for r in first], np.int64).reshape(len(first), parts, width).transpose(1, 0, 2)
    if first and width:
        cut = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda p: F.slice("v", p * width + 1, F.lit(width)))
        different = kept.select(F.posexplode(cut).alias("position", "part")).groupBy("position", "part").count()
        books = fit_codebooks(written(different.orderBy("position", "part"), "parts"), books, rounds)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = _matrix(batch.column("v")).reshape(batch.num_rows, parts, width)
            codes, error = np.zeros((batch.num_rows, parts), np.uint8), np.zeros(batch.num_rows, np.int64)
            for position in range(parts if width else 0):
                different, where = np.unique(rows[:, position], axis=0, return_inverse=True)
                index, distance = nearest_entries(different, books[position])
                codes[:, position] = index[where.ravel()]
                error += distance[where.ravel()]
            columns = [batch.column("vec_id"), batch.column("label"), pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(error)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    types = dict(kept.dtypes)
    coded = written(kept.mapInArrow(encode, f"vec_id {types['vec_id']}, label {types['label']}, code string, error long"), "codes")
    errors = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(errors, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
