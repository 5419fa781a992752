"""Orderings: first row per key, global positions, timeline order.

Two patterns recur in the jobs and both must scale:

* "the first row per key in file order" is a grouped ``min_by`` over the
  file-order ordinal.  It is an aggregate, so Spark combines partially on the
  map side and a hot key never lands whole in one task.
* "the 1-based position of each row in some total order" comes from sorted
  Parquet files: each file's rows are counted, and a row's place is the number of
  rows in earlier files plus its row index.
* positions in file order need no sort at all: the file-order ordinal is
  deterministic, so block counts, their running sum and a window within
  fixed-size blocks number the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.schema import TIMELINE_KEYS
from tidemark.sources.fs import fresh_dir


def first_per_key(df: DataFrame, keys, order: Column, columns=None) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` value.

    ``columns`` (default: every other column) are taken from that row.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    columns = [c for c in (columns or df.columns) if c not in keys]
    packed = F.struct(*[F.col(c) for c in columns])
    picked = df.groupBy(*keys).agg(F.min_by(packed, order).alias("_first"))
    return picked.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in columns])


def with_position(df: DataFrame, keys: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based ``name`` column numbering rows in the order of ``keys``.

    Give ``keys`` a total order (or accept that fully tied rows swap).  The
    sorted rows are written to the work folder once; the files' names and the
    rows' places in them are fixed then, so a lost task is simply read again.
    """
    spark, (plain, path) = df.sparkSession, (fresh_dir(df.sparkSession, name) for name in ("unordered", "ordered"))
    # Sorting reads its input twice (to find the ranges, and to sort), so ``df`` is computed once before.
    df.write.parquet(plain)
    spark.read.schema(df.schema).parquet(plain).orderBy(*keys).write.parquet(path)
    rows = spark.read.schema(df.schema).parquet(path).select("*", F.col("_metadata.file_name").alias("_name"), F.col("_metadata.row_index").alias("_index"))
    part, piece = (F.regexp_extract("_name", r"^part-(\d+)-.*?(?:-c(\d+))?\.", i).try_cast("bigint") for i in (1, 2))
    counts = rows.groupBy("_name").agg(F.count(F.lit(1)).alias("_n")).withColumn("_part", part).withColumn("_piece", F.coalesce(piece, F.lit(0)))
    before = Window.orderBy("_part", "_piece").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file: safe to broadcast.
    offsets = counts.select("_name", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return rows.join(F.broadcast(offsets), "_name").select(
        *[F.col(f"`{c}`") for c in df.columns], (F.col("_offset") + F.col("_index") + 1).cast("bigint").alias(name)
    )


def timeline_keys(df: DataFrame) -> list[Column]:
    """Timeline order: subject (as text), time, event type, code, then the
    remaining columns in schema order, each ascending with nulls last."""
    rest = [c for c in df.columns if c not in TIMELINE_KEYS]
    return [F.col(c).asc_nulls_last() for c in (*TIMELINE_KEYS, *rest)]


def timeline_order(events: DataFrame) -> DataFrame:
    """Every event with ``position``, its 1-based place in timeline order."""
    return with_position(events, timeline_keys(events))


def sort_timeline(events: DataFrame) -> DataFrame:
    """Events sorted in timeline order (a distributed range sort)."""
    return events.orderBy(*timeline_keys(events))


def file_position(df: DataFrame, name: str = "_pos", block_rows: int = 1 << 20) -> DataFrame:
    """Number rows 1.. in file order (needs the ``_file``/``_row`` ordinal).

    File order is deterministic, so no sort or checkpoint is needed: rows are
    grouped in blocks of ``block_rows`` consecutive row indexes of a file;
    each block's first position is a running sum over the per-block counts
    (one small row per block), and rows are numbered within their block by a
    window whose partitions hold at most ``block_rows`` rows.
    """
    cols = df.columns
    keyed = df.withColumn("_blk", F.floor(F.col("_row") / F.lit(block_rows)))
    counts = keyed.groupBy("_file", "_blk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_file", "_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_file", "_blk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy("_file", "_blk").orderBy("_row")
    ranked = keyed.withColumn("_r", F.row_number().over(within))
    return ranked.join(offsets, ["_file", "_blk"]).select(
        *[F.col(c) for c in cols], (F.col("_off") + F.col("_r")).cast("bigint").alias(name)
    )
