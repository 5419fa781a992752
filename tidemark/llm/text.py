"""Small helpers the corpus operators share: words, scratch tables, numbering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.fs import fresh_dir

#: White space that separates words: space and the five ASCII controls 9-13.
SPACE = " \t\n\r\x0b\f"
#: A word, as a regular expression for Spark and Python alike.
WORD = r"[^\x20\x09-\x0D]+"
#: Spark's setting to remove a query's shuffle files as soon as it has ended.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def byte_words(text: str) -> list[bytes]:
    """The words of ``text`` as UTF-8 (``bytes.split`` splits at exactly SPACE)."""
    return text.encode("utf-8", "surrogatepass").split()


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps then start from files that every executor can reach, so a lost
    executor costs a re-read and never a recomputation of the whole plan.  Shuffle
    files aren't needed any more then and don't add up over the steps.
    """
    path = fresh_dir(df.sparkSession, name)
    conf = df.sparkSession.conf
    before = conf.get(CLEAN_UP, "false")
    conf.set(CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(CLEAN_UP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def drop_clashes(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` without the columns that an operator is about to add itself."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def numbered(df: DataFrame, group: str, order: list[Column], name: str, block: Column) -> DataFrame:
    """Number the rows of each ``group`` from 0 without a gap, in ``name``.

    Rows are numbered within (group, block) and shifted by the rows of the
    group's earlier blocks, so that no task sorts a whole group.  ``block`` must
    spread every group over many values.
    """
    keyed = df.withColumn("_block", block)
    sizes = keyed.groupBy(group, "_block").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        F.col(group).alias("_g"), F.col("_block").alias("_b"), F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start")
    )
    inside = F.row_number().over(Window.partitionBy(group, "_block").orderBy(*order))
    return (
        keyed.withColumn("_r", inside)
        .join(starts, F.col(group).eqNullSafe(F.col("_g")) & (F.col("_block") == F.col("_b")))
        .withColumn(name, (F.col("_start") + F.col("_r") - 1).cast("long"))
        .drop("_block", "_r", "_g", "_b", "_start")
    )
