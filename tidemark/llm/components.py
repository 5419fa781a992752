"""Connected components of a graph that is larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import written


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")).select("e.*")


def _hook(pairs: DataFrame) -> DataFrame:
    """Pairs (a, b) with the smallest of each a's neighbours and itself, ``low``.

    The minimum is an aggregate, so a node with very many neighbours is combined
    before the shuffle, and the join back can be split by its rows.
    """
    lowest = pairs.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("_a"), F.least("_a", "low").alias("low"))
    return pairs.join(lowest, F.col("a") == F.col("_a")).select("a", "b", "low")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b long), root the smallest node.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to the smallest one, then its smaller neighbours and itself.  The
    number of edges never grows, and the number of rounds grows with the
    logarithm of the longest chain.  Each round is written to the shared folder.
    """
    now = written(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        large = _hook(_both_ways(now)).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        down = large.filter("a <> b").distinct()
        small = _hook(down).select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        now = written(small.select("e.*").filter("a <> b").distinct(), "links")
        # The same edges as before, told by their number and an order-free sum of hashes.
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
