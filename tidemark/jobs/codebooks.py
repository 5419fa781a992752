"""Codebook jobs over the versioned diagnosis dictionary and coded data.
Each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.exprs import strip
from tidemark.jobs.extract import diagnosis_codebook, mimic_hosp_diagnoses
from tidemark.operators import codes
from tidemark.operators.temporal import packed_codes
from tidemark.sources import fs
from tidemark.sources.tables import load, read_raw, table_path


def mimic_codebook_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnosis_codebook(spark, tables_dir)


def codebook_from_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_raw(spark, table_path(tables_dir, "icd_dictionary"), with_order=True)
    return codes.codebook_from_table(raw, "ICD_CODE", "LONG_TITLE").select("code", "description")


def _dx10_codes(spark, d):
    dx = load(spark, d, "diagnoses_icd")
    return dx.filter(F.col("icd_version") == 10).select(strip(F.col("icd_code")).alias("code")).filter(
        F.col("code").isNotNull() & (F.col("code") != "")
    )


def describe_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    book = codes.vocabulary(diagnosis_codebook(spark, tables_dir), "diagnosis_10")
    return codes.longest_prefix(_dx10_codes(spark, tables_dir), book, vocab_col=None)


def missing_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    book = codes.vocabulary(diagnosis_codebook(spark, tables_dir), "diagnosis_10")
    return codes.missing_codes(_dx10_codes(spark, tables_dir), book)


def code_exists(spark: SparkSession, tables_dir: str) -> DataFrame:
    dx = load(spark, tables_dir, "diagnoses_icd").select(
        strip(F.col("icd_code")).alias("icd_code"), "icd_version"
    ).filter(F.col("icd_code").isNotNull() & (F.col("icd_code") != ""))
    keyed = dx.select("icd_code", "icd_version", F.concat(F.lit("diagnosis_"), F.col("icd_version").cast("string")).alias("vocabulary"))
    found = codes.code_exists(keyed.select(F.col("icd_code").alias("code"), "vocabulary"), diagnosis_codebook(spark, tables_dir))
    return keyed.select("icd_code", "icd_version", "vocabulary").distinct().join(
        found.withColumnRenamed("code", "icd_code"), ["icd_code", "vocabulary"], "left"
    ).select("icd_code", F.col("icd_version").cast("int"), "exists")


def merge_codebooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    book = diagnosis_codebook(spark, tables_dir)
    return codes.merge_codebooks(codes.vocabulary(book, "diagnosis_9"), codes.vocabulary(book, "diagnosis_10"))


def code_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct diagnosis codes of the abstracts, also saved one per line."""
    dad = load(spark, tables_dir, "dad")
    distinct = dad.select(F.explode(packed_codes("DXCODE", 25)).alias("code")).distinct()
    out = fs.fresh_dir(spark, "code-vocabulary")
    distinct.write.text(out)
    return spark.read.text(out).select(F.col("value").alias("code"))


def search_codebook(spark: SparkSession, tables_dir: str) -> DataFrame:
    book = codes.vocabulary(diagnosis_codebook(spark, tables_dir), "diagnosis_10")
    return codes.search_codebook(book, "kidney", 10)


def profile_codebook(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_raw(spark, table_path(tables_dir, "icd_dictionary"))
    return codes.profile_codebook(raw, "icd_code", "long_title")


def describe_routed(spark: SparkSession, tables_dir: str) -> DataFrame:
    book = diagnosis_codebook(spark, tables_dir)
    loaded = [r["vocabulary"] for r in book.select("vocabulary").distinct().collect()]
    events = mimic_hosp_diagnoses(spark, tables_dir)
    return codes.describe_routed(events, book, loaded).select("code", "vocabulary", "description")


def lookup_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookups per vocabulary when every diagnosis event's code is described."""
    book = diagnosis_codebook(spark, tables_dir)
    loaded = [r["vocabulary"] for r in book.select("vocabulary").distinct().collect()]
    events = mimic_hosp_diagnoses(spark, tables_dir).select("code")
    described = codes.describe_routed(events, book, loaded)
    lookups = events.join(described, "code", "left").select("vocabulary", "matched_code")
    return codes.lookup_coverage(lookups, book)


def export_codebook(book: DataFrame, path: str) -> None:
    """Write ``code,description`` CSV with a header; quoting keeps commas,
    quotes and non-ASCII text intact."""
    book.select("code", "description").write.option("header", True).option("escape", '"').option(
        "quoteAll", True
    ).option("encoding", "UTF-8").csv(path)


def codebook_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    book = codes.vocabulary(diagnosis_codebook(spark, tables_dir), "diagnosis_10")
    out = fs.fresh_dir(spark, "codebook-export")
    export_codebook(book, out)
    # Every field is quoted, so an empty description reads back as ''.
    return read_codebook_csv(spark, out)


def read_codebook_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported ``code,description`` CSV back, empty text kept."""
    return (
        spark.read.option("header", True).option("escape", '"').option("multiLine", True)
        .option("nullValue", "\u0000").option("emptyValue", "")
        .schema("code string, description string").csv(path)
    )
