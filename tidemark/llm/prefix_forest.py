"""Approximate nearest neighbours with a forest of hash prefixes.

Each tree hashes a vector to a long string of random-hyperplane signs and keeps
the rows sorted by it.  A query descends every tree to its longest matching
prefix, then all trees ascend together, one bit at a time, until their ranges
hold enough candidates; these are ranked by their true inner product.  The rows
lie in blocks with a forest each, and blocks of queries visit all of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.text import written

HASH_BITS = 32
RESULT = "query_id long, vec_id long, score double"


class PrefixForest:
    """Sorted hash strings over one block of vectors."""

    def __init__(self, vectors: np.ndarray, trees: int = 12, seed: int = 5):
        self.vectors = vectors
        self._planes = np.random.default_rng(seed).standard_normal((trees, vectors.shape[1], HASH_BITS)).astype(np.float32)
        self._trees = []
        for planes in self._planes:
            strings = self._hash(vectors, planes)
            order = np.argsort(strings, kind="stable")
            self._trees.append((strings[order], order))

    @staticmethod
    def _hash(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
        signs = vectors.astype(np.float32) @ planes > 0
        return np.packbits(signs, axis=1).view(">u4").ravel().astype(np.int64)

    def _ranges(self, queries: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Prefix length per query, and each tree's range of rows at that length."""
        hashes = [self._hash(queries, planes) for planes in self._planes]
        length = np.full(len(queries), -1)
        low, high = np.zeros((2, len(self._trees), len(queries)), np.int64)
        for bits in range(HASH_BITS, -1, -1):
            todo = np.flatnonzero(length < 0)
            if not len(todo):
                break
            free = HASH_BITS - bits
            for t, (strings, _) in enumerate(self._trees):
                prefix = hashes[t][todo] >> free << free
                low[t, todo] = np.searchsorted(strings, prefix)
                high[t, todo] = np.searchsorted(strings, prefix + (1 << free))
            full = (high[:, todo] - low[:, todo]).sum(axis=0) >= wanted
            length[todo[full if bits else slice(None)]] = bits
        return length, low, high

    def scores(self, queries: np.ndarray, wanted: int) -> np.ndarray:
        """Inner products of queries and their candidates; -inf for all other rows."""
        out = np.full((len(queries), len(self.vectors)), -np.inf, np.float32)
        length, low, high = self._ranges(queries, wanted)
        for t, (_, order) in enumerate(self._trees):
            # Queries that stopped at the same range share one matrix product.
            ranges, which = np.unique(np.stack([low[t], high[t]]), axis=1, return_inverse=True)
            for k, (a, b) in enumerate(ranges.T):
                if a < b:
                    asking, rows = np.flatnonzero(which.ravel() == k), order[a:b]
                    out[np.ix_(asking, rows)] = (queries[asking] @ self.vectors[rows].T).astype(np.float32)
        return out


def usable(embedding: Column) -> Column:
    """Vectors that can be compared: no null or non-finite part, and not all zero."""
    value = lambda x: F.coalesce(x.cast("double"), F.lit(float("nan")))
    finite = F.forall(embedding, lambda x: ~F.isnan(value(x)) & (F.abs(value(x)) < float("inf")))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, share: float = 1.2, trees: int = 12,
    block: int = 1 << 15, vec_id: str = "vec_id", embedding: str = "embedding",
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each query.

    Returns ``query_id, rank, vec_id, score``, ranks from 1, ties to the smaller
    vec_id; a query never finds its own id.  The trees' ranges hold at least
    ``share`` times the rows of a block together (a row may lie in several), so
    ``share`` trades time for recall.  Vectors that are null, zero, of another
    length than most, or hold null or non-finite parts take no part; neither do
    null ids.
    """
    plain = lambda df: df.select(F.col(vec_id).alias("id"), F.col(embedding).cast("array<double>").alias("v")).filter(F.col("id").isNotNull() & usable(F.col("v")))
    rows, asked = written(plain(vectors), "vectors"), written(plain(queries), "queries")
    sizes = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    width, n_rows = sizes or (0, 0)
    rows, asked = rows.filter(F.size("v") == width), asked.filter(F.size("v") == width)
    row_blocks, query_blocks = -(-n_rows // block) or 1, -(-asked.count() // (block // 4)) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(int(n) - 1)))
    dealt = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(int(n))).cast("int")
    left = rows.withColumn("rows", dealt(row_blocks, 1)).withColumn("queries", every(query_blocks))
    right = asked.withColumn("queries", dealt(query_blocks, 2)).withColumn("rows", every(row_blocks))

    def search(stored: pa.Table, asking: pa.Table) -> pa.Table:
        names = [c.split()[0] for c in RESULT.split(", ")]
        kinds = [pa.int64(), pa.int64(), pa.float64()]
        if not stored.num_rows or not asking.num_rows:
            return pa.table([pa.array([], t) for t in kinds], names)
        matrix = lambda t: t["v"].combine_chunks().flatten().to_numpy().reshape(-1, width)
        ids, query_ids, queries = stored["id"].to_numpy(), asking["id"].to_numpy(), matrix(asking)
        forest, parts = PrefixForest(matrix(stored), trees), []
        for at in range(0, len(queries), 128):
            some = queries[at : at + 128]
            found = forest.scores(some, int(share * len(ids)))
            found[query_ids[at : at + 128, None] == ids] = -np.inf
            last = np.partition(found, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(some), -np.inf)
            for i, row in enumerate(found):
                # Single precision picks; equal vectors must get equal scores below.
                near = np.flatnonzero((row > -np.inf) & (row >= last[i] - 1e-5 * max(1, abs(last[i]) if np.isfinite(last[i]) else 1)))
                exact = (forest.vectors[near] * some[i]).sum(axis=1)
                best = np.lexsort((ids[near], -exact))[:k]
                parts.append((np.full(len(best), query_ids[at + i]), ids[near][best], exact[best]))
        return pa.table([pa.array(np.concatenate(c), t) for c, t in zip(zip(*parts), kinds)], names)

    found = left.groupBy("rows", "queries").cogroup(right.groupBy("rows", "queries")).applyInArrow(search, RESULT)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
