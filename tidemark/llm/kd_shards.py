"""K-d tree sharding: near-equal shards of documents with similar metadata.

The set of documents is split again and again at the weighted median (weights
are bytes) along the dimension in which it is widest, until each leaf holds its
share of the bytes.  Medians are found by counting bytes in a thousand ranges at
a time, so only a few thousand sums reach the driver whatever the table's size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import numbered, written

BINS = 1024
SCALE = (1 << 31) - 1


@dataclass
class Split:
    """``key`` up to ``at`` goes left; leaves are shard numbers."""

    key: str
    at: int
    left: Split | int
    right: Split | int

    def leaf(self) -> Column:
        side = lambda s: F.lit(s) if isinstance(s, int) else s.leaf()
        return F.when(F.col(self.key) <= self.at, side(self.left)).otherwise(side(self.right))


@dataclass
class _Node:
    first: int  # its leaves are first .. first + leaves - 1
    leaves: int
    key: str = ""
    low: int = 0
    high: int = 0
    below: int = 0  # bytes of the node left of low
    want: float = 0
    total: int = 0
    at: int | None = None
    children: tuple[_Node, _Node] | None = None


def text_rank(column: Column) -> Column:
    """The first seven bytes of a text as a number that keeps their order."""
    return F.conv(F.rpad(F.hex(F.substring(column.cast("binary"), 1, 7)), 14, "0"), 16, 10).cast("double")


def _tree(root: _Node) -> Split | int:
    if root.children is None:
        return root.first
    return Split(root.key, root.at, *map(_tree, root.children))


def _node_number(root: _Node) -> Column:
    """The first leaf of the deepest known node that a row lies in."""
    if root.children is None:
        return F.lit(root.first)
    return F.when(F.col(root.key) <= root.at, _node_number(root.children[0])).otherwise(_node_number(root.children[1]))


def fit_tree(rows: DataFrame, keys: list[str], leaves: int, closeness: float = 1e-4) -> Split | int:
    """Splits ``rows`` (``size`` and integer ``keys``) into ``leaves`` of equal bytes.

    A median is exact up to ``closeness`` of its node's bytes or up to one
    document, whichever is more.
    """
    root = _Node(0, leaves)
    level = [root] if leaves > 1 else []
    while level:
        number = _node_number(root)
        ends = [f(k).alias(f"{n}_{k}") for k in keys for n, f in (("low", F.min), ("high", F.max))]
        known = {r["node"]: r for r in rows.groupBy(number.alias("node")).agg(F.sum("size").alias("total"), *ends).collect()}
        level = [n for n in level if n.first in known]
        for n in level:
            r = known[n.first]
            n.key = max(keys, key=lambda k: (r[f"high_{k}"] >> 31) - (r[f"low_{k}"] >> 31))
            n.low, n.high, n.total = r[f"low_{n.key}"], r[f"high_{n.key}"], r["total"]
            n.want = n.total * (n.leaves // 2) / n.leaves
        looking = level
        while looking:
            value = bin_ = F.lit(None).cast("long")
            for n in looking:
                here, step = number == n.first, (n.high - n.low) // BINS + 1
                inside = here & F.col(n.key).between(n.low, n.high)
                value = F.when(inside, F.col(n.key)).otherwise(value)
                bin_ = F.when(inside, F.floor((F.col(n.key) - n.low).cast("long") / F.lit(step))).otherwise(bin_)
            sums: dict[int, list] = {n.first: [] for n in looking}
            counted = rows.select(number.alias("node"), value.alias("value"), bin_.alias("bin"), "size").filter("bin is not null")
            ranges = counted.groupBy("node", "bin").agg(F.min("value").alias("low"), F.max("value").alias("high"), F.sum("size").alias("size"))
            for r in ranges.collect():
                sums[r["node"]].append((r["low"], r["high"], r["size"]))
            for n in looking:
                previous = n.low - 1
                for low, high, size in sorted(sums[n.first]):
                    if n.below + size >= n.want:
                        break
                    n.below += size
                    previous = high
                if low == high or size <= closeness * n.total:
                    n.at = high if n.want - n.below > size / 2 else previous
                else:
                    n.low, n.high = low, high
            looking = [n for n in looking if n.at is None]
        for n in level:
            half = n.leaves // 2
            n.children = _Node(n.first, half), _Node(n.first + half, n.leaves - half)
        level = [c for n in level for c in n.children if c.leaves > 1]
    return _tree(root)


def shard_documents(
    docs: DataFrame, dimensions: dict[str, Column], target_bytes: int | None = None, shards: int = 16, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs``.

    ``dimensions`` are numeric metadata columns; each is scaled to its range and
    ties are broken by a hash of the row, so that equal values can be split.
    Leaves hold about ``target_bytes``, or there are ``shards`` of them.  The size
    is the text's UTF-8 bytes plus 1 (null: 1); ``slot`` numbers a shard's rows
    from 0.  Nulls in a dimension count as its smallest value.
    """
    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    values = [v.cast("double").alias(f"v{i}") for i, v in enumerate(dimensions.values())]
    plain = written(
        docs.select(F.col(doc_id).alias("doc_id"), (F.length(content) + 1).cast("long").alias("size"), F.crc32(content).alias("text_crc32"), *values), "metadata"
    )
    ends = plain.agg(F.count(F.lit(1)), F.sum("size"), *[f(f"v{i}") for i in range(len(values)) for f in (F.min, F.max)]).first()
    keys = []
    for i in range(len(values)):
        low, high = ends[2 + 2 * i] or 0.0, ends[3 + 2 * i] or 0.0
        scaled = F.coalesce(F.floor((F.col(f"v{i}") - low) / ((high - low) or 1.0) * SCALE), F.lit(0)).cast("long")
        tie = F.shiftrightunsigned(F.xxhash64("doc_id", "text_crc32", F.lit(i)), 33)
        keys.append((F.shiftleft(scaled, 31) + tie).alias(f"k{i}"))
    rows = written(plain.select("doc_id", "size", "text_crc32", *keys), "keys")
    leaves = max(1, round((ends[1] or 0) / target_bytes)) if target_bytes else shards
    tree = fit_tree(rows, [f"k{i}" for i in range(len(values))], leaves)
    shard = F.lit(tree) if isinstance(tree, int) else tree.leaf()
    placed = rows.select("doc_id", "size", "text_crc32", shard.cast("int").alias("shard"))
    blocks = 8 + ends[0] // (leaves * 100_000)
    order = [F.col("doc_id"), F.col("text_crc32"), F.col("size")]
    return numbered(placed, "shard", order, "slot", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(blocks)))
