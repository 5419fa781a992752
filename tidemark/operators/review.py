"""Review tools over event tables and stores: selections, top values,
examples per code prefix, one subject's timeline and reproducible samples.

Where a limit appears it is the feature itself (a top-k report or a sample),
and it runs as Spark's distributed top-k, never as a collect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.ordering import timeline_keys

NULL_LABEL = "<NA>"


def select_events(events: DataFrame, event_types=None, code_prefix: str | None = None,
                  exclude_source: str | None = None) -> DataFrame:
    """Events of the given types whose code starts with ``code_prefix``
    (case-sensitive), leaving out one source table."""
    cond = F.lit(True)
    if event_types:
        cond = cond & F.col("event_type").isin(*event_types)
    if code_prefix is not None:
        cond = cond & F.col("code").startswith(code_prefix)
    if exclude_source is not None:
        cond = cond & ~F.col("source_table").eqNullSafe(F.lit(exclude_source))
    return events.filter(cond)


def top_values(events: DataFrame, value, top_n: int = 30) -> DataFrame:
    """Most frequent values (nulls as ``<NA>``) with rank, count and the
    number of rows scanned on every row."""
    labelled = events.select(F.coalesce(value.cast("string"), F.lit(NULL_LABEL)).alias("value"))
    # The total comes as a further group of the same aggregation, and sorts first.
    counts = labelled.rollup("value").agg(F.grouping("value").alias("_total"), F.count(F.lit(1)).alias("n"))
    order = [F.desc("_total"), F.desc("n"), F.asc("value")]
    few = counts.orderBy(*order).limit(top_n + 1)
    numbered = few.select(
        (F.row_number().over(Window.orderBy(*order)) - 1).cast("int").alias("rank"), "value", F.col("n").cast("bigint"),
        F.first("n").over(Window.orderBy(*order)).cast("bigint").alias("rows_scanned"),
    )
    return numbered.filter("rank > 0")


def code_prefix(levels: int = 2):
    """The first ``levels`` ``//`` segments of ``code``."""
    return F.substring_index(F.col("code"), "//", levels)


def examples_per_prefix(events: DataFrame, per_prefix: int = 3) -> DataFrame:
    """The first ``per_prefix`` events in timeline order for each top-level
    code prefix, with ``prefix`` and ``rank``; null codes are skipped.

    Spark keeps only the first rows of each prefix in every task before the
    shuffle, so a prefix with most of the rows costs no more than another.
    """
    prefix = F.substring_index(F.col("code"), "//", 1)
    first = Window.partitionBy("prefix").orderBy(*timeline_keys(events))
    ranked = events.filter(F.col("code").isNotNull()).withColumn("prefix", prefix).withColumn("rank", F.row_number().over(first))
    return ranked.filter(F.col("rank") <= per_prefix)


def head_in_timeline(events: DataFrame, n: int) -> DataFrame:
    """The first ``n`` events in timeline order, numbered 1..n."""
    keys = timeline_keys(events)
    top = events.orderBy(*keys).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*keys)).cast("int"))


def seeded_sample(numbered: DataFrame, n: int, seed: int, position_col: str = "position") -> DataFrame:
    """``n`` rows chosen by a seeded hash of their position (reproducible)."""
    return numbered.orderBy(F.xxhash64(F.lit(seed), F.col(position_col)), F.col(position_col)).limit(n)
