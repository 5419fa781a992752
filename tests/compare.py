"""Order-free comparison of a Spark result with a reference result."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

from tidemark.sources.tables import TABLE_COLUMNS

TABLES = list(TABLE_COLUMNS)


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        if not os.path.exists(f"{tables_dir}/{name}.parquet"):
            continue  # a table that comes from elsewhere
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(sql).fetch_df()


def _norm(v, numeric: bool):
    if isinstance(v, np.generic):
        v = v.item()
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, float) and v.is_integer() and not numeric:
        return int(v)
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None).isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, False) for x in list(v))
    if numeric:
        try:
            return round(float(v), 6)
        except (TypeError, ValueError):
            return str(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    if isinstance(v, float):
        return round(v, 6)
    return v


def rows(df: pd.DataFrame, columns, numeric=()):
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v, c in numeric) for c, v in zip(columns, rec)))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, ref: pd.DataFrame, numeric=("value_num",)):
    got = spark_df.toPandas()
    assert list(got.columns) == list(ref.columns), (list(got.columns), list(ref.columns))
    a, b = rows(got, got.columns, numeric), rows(ref, ref.columns, numeric)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
