"""Event-table jobs: full builds, the bucketed store and what reads it.

Each job takes ``(spark, tables_dir)``.  Jobs that write (flat parts, the
bucketed store, samples) write below a fresh folder of the session's work
directory (``tidemark.work.dir``, else under ``spark.checkpoint.dir``) and
return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.hashing import bucket_column
from tidemark.operators import audit, review
from tidemark.operators.ordering import timeline_order as number_timeline
from tidemark.plans import build, store
from tidemark.sources import fs
from tidemark.sources.tables import load

BUCKETS = 256
# Lab files that one streamed batch takes at most: batches run one after the other, so
# each must hold enough files to keep every core busy.
FILES_PER_BATCH = 1000

# CSV that reads back exactly: microseconds, outer spaces, line breaks, and empty
# text (quoted) told from null (an unquoted mark).
REVIEW_CSV = {
    "header": True, "escape": '"', "quoteAll": True, "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "nullValue": "\\N", "emptyValue": "",
}


def mimic_events(spark: SparkSession, tables_dir: str, components=None, cohort: DataFrame | None = None) -> DataFrame:
    """The MIMIC event table as one lazy plan (no write)."""
    return build.union_events(build.build_events(spark, tables_dir, "mimic", components, cohort))


def ahs_events(spark: SparkSession, tables_dir: str, components=None, cohort: DataFrame | None = None) -> DataFrame:
    """The AHS event table as one lazy plan (no write)."""
    return build.union_events(build.build_events(spark, tables_dir, "ahs", components, cohort))


def _build_and_write(spark, tables_dir, source, name, components=None):
    out = fs.fresh_dir(spark, name)
    events = build.union_events(build.build_events(spark, tables_dir, source, components))
    build.write_flat(events, out)
    written = spark.read.parquet(out)
    # Report rows and distinct subjects per component of this build.
    build.event_summary(written).orderBy("component").show(truncate=False)
    return written


def mimic_event_build(spark: SparkSession, tables_dir: str | dict[str, str], components=None) -> DataFrame:
    """Build every MIMIC component, write flat Parquet parts of at most
    100,000 rows, report rows and subjects per component, return the rows.

    ``tables_dir`` may map each table to a path of its own, gzip CSV included;
    a path for ``lab_dictionary`` adds lab names."""
    return _build_and_write(spark, tables_dir, "mimic", "mimic-events", components)


def ahs_event_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build every AHS component and write flat Parquet parts."""
    return _build_and_write(spark, tables_dir, "ahs", "ahs-events")


def mimic_store(spark: SparkSession, tables_dir: str) -> str:
    """Write a fresh bucketed MIMIC store with every component; returns its root."""
    root = fs.fresh_dir(spark, "mimic-store")
    parts = build.build_events(spark, tables_dir, "mimic")
    store.write_store(spark, root, parts, "mimic", BUCKETS)
    return root


def bucketed_event_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the MIMIC events patient-bucketed and return the stored rows."""
    return store.read_store_data(spark, mimic_store(spark, tables_dir))


def ahs_patient_store(spark: SparkSession, tables_dir: str, components=None) -> DataFrame:
    """Store the events of every AHS table patient-bucketed, diagnoses and
    procedures with their descriptions, and return the stored rows."""
    root = fs.fresh_dir(spark, "ahs-store")
    store.write_store(spark, root, build.build_events(spark, tables_dir, "ahs_described", components), "ahs", BUCKETS)
    return store.read_store_data(spark, root)


def component_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every component, then recompute labs and refresh the store."""
    root = mimic_store(spark, tables_dir)
    labs = build.build_events(spark, tables_dir, "mimic", ["labs"])
    store.refresh_components(spark, root, labs, BUCKETS)
    return store.read_store_data(spark, root)


def patient_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.read_index(spark, mimic_store(spark, tables_dir))


def component_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per component and bucket, counted from the events before any write."""
    return audit.component_stats(store.with_buckets(mimic_events(spark, tables_dir), BUCKETS))


def validate_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.validate_store(spark, mimic_store(spark, tables_dir))


def patient_timeline_from_store(spark: SparkSession, root: str, subject_id: str, n: int = 100) -> DataFrame:
    """First ``n`` events of one subject in timeline order, read from its
    bucket only (the index names the bucket; the filter prunes the rest)."""
    hit = store.read_index(spark, root).filter(F.col("subject_id") == subject_id).select("bucket").limit(1).collect()
    if not hit:
        raise KeyError(f"subject {subject_id} is not in the store at {root}")
    rows = store.read_bucket(spark, root, hit[0]["bucket"]).filter(F.col("subject_id") == subject_id).drop("bucket")
    return review.head_in_timeline(rows, n)


def patient_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patient_timeline_from_store(spark, mimic_store(spark, tables_dir), "10000001")


def top_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review.top_values(mimic_events(spark, tables_dir), F.col("code"))


def top_code_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review.top_values(mimic_events(spark, tables_dir), review.code_prefix(2))


def review_sample_from_store(spark: SparkSession, root: str, subject_id: str, n: int = 100, seed: int = 42) -> DataFrame:
    """A seeded sample of ``n`` events from the first ``10n`` of the bucket
    holding ``subject_id``, written as CSV with a header and read back."""
    hit = store.read_index(spark, root).filter(F.col("subject_id") == subject_id).select("bucket").limit(1).collect()
    if not hit:
        raise KeyError(f"subject {subject_id} is not in the store at {root}")
    bucket = store.read_bucket(spark, root, hit[0]["bucket"]).drop("bucket")
    sample = review.seeded_sample(review.head_in_timeline(bucket, 10 * n), n, seed)
    out = fs.fresh_dir(spark, "review-sample")
    sample.coalesce(1).write.options(**REVIEW_CSV).csv(out)
    return spark.read.schema(sample.schema).options(**REVIEW_CSV, multiLine=True).csv(out)


def review_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review_sample_from_store(spark, mimic_store(spark, tables_dir), "10000001")


def event_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build.event_summary(mimic_events(spark, tables_dir))


def ahs_build_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a build of every AHS table produced: rows and subjects per component, standard
    and local lab codes, deaths and censored subjects."""
    parts = build.build_events(spark, tables_dir, "ahs", [*build.AHS_COMPONENTS, *build.AHS_MORE])
    parts["ecg_measurements"] = parts.pop("measurements")
    return build.build_summary(parts)


def compare_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.compare_sources(mimic_events(spark, tables_dir), ahs_events(spark, tables_dir))


def approx_subjects_per_component(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.approx_subjects_per_component(mimic_events(spark, tables_dir))


def select_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review.select_events(
        mimic_events(spark, tables_dir), ["diagnosis"], "DIAGNOSIS//ICD//10//I", exclude_source="ed.diagnosis"
    )


def examples_per_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review.examples_per_prefix(mimic_events(spark, tables_dir))


def timeline_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return number_timeline(mimic_events(spark, tables_dir))


def limit_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build.limit_subjects(mimic_events(spark, tables_dir), 100)


def cohort_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events of the subjects who have an ECG record."""
    cohort = load(spark, tables_dir, "ecg_records").select("subject_id")
    return build.cohort_filter(mimic_events(spark, tables_dir), cohort)


def assign_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    subjects = mimic_events(spark, tables_dir).select("subject_id").filter(F.col("subject_id").isNotNull()).distinct()
    return subjects.select("subject_id", bucket_column(F.col("subject_id"), BUCKETS).alias("bucket"))


def lab_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the lab table into a new bucketed store, batch by batch, and
    return the finalized stored rows."""
    from tidemark.streaming.lab_ingest import ingest_labs

    root = fs.fresh_dir(spark, "lab-stream-store")
    # A one-file glob: the streaming file source watches a pattern, not a file.
    ingest_labs(spark, f"{tables_dir.rstrip('/')}/labevents.parque[t]", root, BUCKETS, FILES_PER_BATCH)
    return store.read_store_data(spark, root)
