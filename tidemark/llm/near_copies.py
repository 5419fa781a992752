"""SimHash near-duplicates, found without a miss by covering hashing.

Fingerprints within ``radius`` bits of each other have to meet.  Bit i gets a
nonzero label m(i) of radius + 1 bits, and table v (every nonzero v) keeps the
bits whose label has an odd overlap with v.  Up to ``radius`` differing bits span
too few dimensions to rule out all v, so some table keeps none of them and both
fingerprints fall into one bucket there: 15 tables for a radius of 3.

A bucket with very many fingerprints (thousands of near copies) is dealt out
again in the same way over the bits its table left out.  The guarantee holds at
every step and the free bits shrink, so no bucket outgrows a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.text import written

#: Fingerprints of one bucket that a task compares with each other at once.
BUCKET = 2048
CHUNK = 1 << 16


def simhash(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of the lower-cased (A-Z) word shingles, repeats included.

    A bit is set if more than half of the shingles' XXH64 hashes (seed 42) have
    it.  Fewer words than ``shingle`` count as one shingle; no word gives 0.
    """
    words = [] if text is None else text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    set_bits = np.zeros(64, np.int64)
    for at in range(0, n, CHUNK):
        block = words[at : at + CHUNK + shingle - 1]
        runs = zip(*(block[k:] for k in range(shingle))) if len(words) >= shingle else [words]
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(r), 42) for r in runs), "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(sum(1 << i for i in np.flatnonzero(2 * set_bits > n).tolist()))


def covering_masks(free: int, radius: int) -> list[int]:
    """Masks over the set bits of ``free``; any ``radius`` of them miss one mask."""
    bits = [i for i in range(64) if free >> i & 1]
    labels = sorted(range(1, 1 << radius + 1), key=int.bit_count)  # single bits first: no mask is empty
    return [sum(1 << b for k, b in enumerate(bits) if (v & labels[k % len(labels)]).bit_count() % 2) for v in labels]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _close_links(prints: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """At most len - 1 links that connect what chains of close fingerprints connect."""
    root = np.arange(len(prints))
    for i in range(len(prints)):
        near = np.flatnonzero(np.bitwise_count(prints[i + 1 :] ^ prints[i]) <= radius) + i + 1
        for other in np.unique(root[near]) if len(near) else ():
            if other != root[i]:
                yield int(prints[other]), int(prints[i])
                root[root == other] = root[i]


def close_pairs(prints: DataFrame, radius: int = 3, bucket: int = BUCKET) -> DataFrame:
    """Links (a, b) among distinct fingerprints (``fp`` long) that connect exactly
    those that a chain of steps of at most ``radius`` bits connects."""
    everything = (1 << 64) - 1
    rows = prints.select("fp", F.lit(-1).cast("long").alias("free"), F.lit(0).cast("long").alias("key"))
    frees, found = [everything], []

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by key; a bucket may continue in the next batch."""
        key_left, left = None, np.array([], np.uint64)
        def out(groups):
            pairs = [p for g in groups if len(g) > 1 for p in _close_links(g, radius)]
            ab = np.array(pairs, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(ab[:, 0]), pa.array(ab[:, 1])], ["a", "b"])

        for batch in batches:
            keys = batch.column(0).to_numpy()
            fps = batch.column(1).to_numpy().view(np.uint64)
            if not len(keys):
                continue
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            groups = [fps[a:b] for a, b in pairwise(cuts)]
            if keys[0] == key_left:
                groups[0] = np.concatenate([left, groups[0]])
            elif len(left):
                groups.insert(0, left)
            key_left, left = keys[-1], groups.pop()
            yield out(groups)
        yield out([left])

    while True:
        tables = [(_signed(free), [(_signed(free & ~m), _signed(m)) for m in covering_masks(free, radius)]) for free in frees]
        deal = F.lit(None).cast("array<struct<free:bigint,mask:bigint>>")
        for free, masks in tables:
            options = F.array(*[F.struct(F.lit(f).cast("long").alias("free"), F.lit(m).cast("long").alias("mask")) for f, m in masks])
            deal = F.when(F.col("free") == free, options).otherwise(deal)
        dealt = rows.select("fp", "key", F.explode(deal).alias("t")).select(
            "fp", "t.free", F.xxhash64("key", "t.free", "t.mask", F.col("fp").bitwiseAND(F.col("t.mask"))).alias("key")
        )
        dealt = written(dealt, "buckets")
        sizes = written(dealt.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), "bucket-sizes")
        small = dealt.join(sizes.filter(F.col("n") <= bucket), "key", "left_semi").select("key", "fp")
        found.append(small.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a long, b long"))
        if not sizes.filter(F.col("n") > bucket).take(1):
            break
        rows = dealt.join(sizes.filter(F.col("n") > bucket), "key", "left_semi").select("fp", "free", "key")
        frees = sorted({f & everything for _, masks in tables for f, _ in masks})
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    return links


def near_copies(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 3
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest doc_id that links reach.  Texts without
    words, null ones included, share fingerprint zero and are linked like any
    other.  Repeated rows each get their row; null ids never become a component's
    id unless it has no other.  Other columns play no part.
    """

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([_signed(simhash(t, shingle)) for t in texts], dtype="int64")

    prints = written(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text)).alias("fp")), "fingerprints")
    firsts = written(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = connected_components(close_pairs(firsts, radius))
    rooted = firsts.join(roots, F.col("fp") == F.col("node"), "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component_id")).withColumnRenamed("root", "_root")
    classes = written(rooted.join(lowest, F.col("root") == F.col("_root")).select(F.col("fp").alias("_fp"), "component_id"), "classes")
    return prints.join(classes, F.col("fp") == F.col("_fp")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_copies(docs: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """``docs`` with one document of each group: that with the smallest id.

    Rows without an id can't be told apart by it and stay; rows that repeat the
    kept id are the kept document.
    """
    groups = near_copies(docs, doc_id, **options)
    copies = groups.filter(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("_copy")).distinct()
    return docs.join(written(copies, "copies"), F.col(doc_id) == F.col("_copy"), "left_anti")
