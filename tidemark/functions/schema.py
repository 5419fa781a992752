"""The patient event schema and the two row-level rules every extractor shares.

An event is one fact about one subject at one time (or at no time, for static
facts such as sex).  Every extractor ends with :func:`normalize_events`, so all
components union cleanly by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.exprs import integer_text

# The fourteen event columns, in storage order.  Only ``time`` is not text.
EVENT_COLUMNS = (
    "subject_id",
    "time",
    "event_type",
    "code",
    "code_system",
    "value_num",
    "value_text",
    "unit",
    "comparator",
    "source_table",
    "provenance_id",
    "encounter_id",
    "site",
    "ecg_id",
)

# Ids that must read the same in every component, whatever type a table gives them.
ID_COLUMNS = ("subject_id", "encounter_id")

# Columns an input must carry before it can be normalized.
REQUIRED_EVENT_COLUMNS = ("subject_id", "time", "event_type", "code")

EVENT_SCHEMA = T.StructType(
    [
        T.StructField(name, T.TimestampNTZType() if name == "time" else T.StringType(), True)
        for name in EVENT_COLUMNS
    ]
)

# Keys of the patient timeline order; every key sorts ascending with nulls last.
TIMELINE_KEYS = ("subject_id", "time", "event_type", "code")


class MissingColumnsError(ValueError):
    """Raised while a plan is built when an input lacks required columns."""


def require_columns(df: DataFrame, required, what: str) -> None:
    """Fail early, naming every required column that ``df`` lacks."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"{what} is missing required column(s): {', '.join(missing)}")


def _as_text(col: Column, dtype: T.DataType) -> Column:
    """Cast one value to event text without turning nulls into words."""
    if isinstance(dtype, T.StringType):
        return col
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        # NaN means missing in the raw tables.
        return F.when(~F.isnan(col), col.cast("string"))
    return col.cast("string")


def normalize_events(df: DataFrame, keep_extras: bool = True) -> DataFrame:
    """Enforce the event schema: the fourteen columns in order, then any extras.

    Missing optional columns become typed nulls, present ones are cast to text
    (``time`` to ``timestamp_ntz``).  Extra columns survive after the fourteen,
    cast to text as well, unless ``keep_extras`` is false.
    """
    require_columns(df, REQUIRED_EVENT_COLUMNS, "event table")
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for name in EVENT_COLUMNS:
        if name not in types:
            target = "timestamp_ntz" if name == "time" else "string"
            cols.append(F.lit(None).cast(target).alias(name))
        elif name == "time":
            cols.append(F.col(name).cast("timestamp_ntz").alias(name))
        else:
            numeric_id = name in ID_COLUMNS and not isinstance(types[name], T.StringType)
            text = integer_text if numeric_id else _as_text
            cols.append(text(F.col(name), types[name]).alias(name))
    if keep_extras:
        for name in df.columns:
            if name not in EVENT_COLUMNS:
                cols.append(_as_text(F.col(name), types[name]).alias(name))
    return df.select(*cols)


def is_valid_event(subject: Column, time: Column, code: Column) -> Column:
    """True for rows with a subject, a time and a usable code.

    A blank subject, a null time, or a null, blank or ``"None"`` code fails.
    """
    blank = r"^\s*$"
    return (
        subject.isNotNull()
        & ~subject.rlike(blank)
        & time.isNotNull()
        & code.isNotNull()
        & ~code.rlike(blank)
        & (F.trim(code) != F.lit("None"))
    )


def valid_events(df: DataFrame) -> DataFrame:
    """Drop rows without a subject, a time or a code (see :func:`is_valid_event`)."""
    return df.filter(is_valid_event(F.col("subject_id"), F.col("time"), F.col("code")))


def timeline_sort_keys(columns=TIMELINE_KEYS) -> list[Column]:
    """Ascending, nulls-last sort keys for the patient timeline order."""
    return [F.col(c).asc_nulls_last() for c in columns]


def full_timeline_sort_keys(df: DataFrame) -> list[Column]:
    """Timeline keys followed by every other column, for a total order."""
    rest = [c for c in df.columns if c not in TIMELINE_KEYS]
    return timeline_sort_keys(TIMELINE_KEYS + tuple(rest))
