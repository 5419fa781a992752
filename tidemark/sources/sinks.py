"""Writers for derived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_feature_table(df: DataFrame, path: str, lists_as_json: bool = False, mode: str = "errorifexists") -> None:
    """Write a feature table (linkage, deaths, labels, histories) as Parquet.

    List columns stay native arrays; ``lists_as_json`` writes them as JSON
    text instead, for readers without list support.
    """
    if lists_as_json:
        df = df.select(
            *[
                F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.ArrayType) else F.col(f.name)
                for f in df.schema.fields
            ]
        )
    df.write.mode(mode).parquet(path)
