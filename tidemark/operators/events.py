"""Building blocks shared by all extractors.

An extractor maps one raw table to event rows.  Most emit one or two events per
source row, which is one ``select`` over ``inline(array(struct, ...))``: a
single scan, no shuffle, no self-union.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.schema import EVENT_COLUMNS, normalize_events


def event_struct(**fields) -> Column:
    """One event as a struct with every event column (missing ones null)."""
    cols = []
    for name in EVENT_COLUMNS:
        value = fields.pop(name, None)
        target = "timestamp_ntz" if name == "time" else "string"
        if value is None:
            value = F.lit(None)
        elif not isinstance(value, Column):
            value = F.lit(value)
        cols.append(value.cast(target).alias(name))
    for name, value in fields.items():
        value = value if isinstance(value, Column) else F.lit(value)
        cols.append(value.cast("string").alias(name))
    return F.struct(*cols)


def explode_events(df: DataFrame, *events: Column, keep=()) -> DataFrame:
    """One output row per struct in ``events`` per input row.

    ``keep`` names input columns carried along (for later filters or order).
    """
    arr = F.array(*events) if len(events) > 1 else F.array(events[0])
    return df.select(*keep, F.inline(arr))


def single_event(df: DataFrame, keep=(), **fields) -> DataFrame:
    """One event per input row."""
    return df.select(*keep, event_struct(**fields).alias("_e")).select(*keep, "_e.*")


def finish(events: DataFrame, keep_extras: bool = True) -> DataFrame:
    """Normalize to the event schema and drop helper columns."""
    helpers = [c for c in events.columns if c.startswith("_")]
    return normalize_events(events.drop(*helpers), keep_extras=keep_extras)
