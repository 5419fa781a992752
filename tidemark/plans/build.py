"""Whole-source event builds.

A source build runs a chosen set of components (extractor functions over the
raw tables), normalizes each to the event schema and unions them by name.
Nothing runs until the caller writes or collects: the union, cohort semi
joins and projections form one lazy plan, so Catalyst prunes the columns each
extractor reads and pushes cohort filters towards the scans.

A user-written component is any function ``(spark, tables_dir) -> DataFrame``
of events; it goes through the same cohort filter, union and sinks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.exprs import integer_text
from tidemark.functions.schema import EVENT_COLUMNS, normalize_events
from tidemark.operators import ahs, mimic
from tidemark.operators.codes import codebook_fixed_width, codebook_from_versioned, vocabulary
from tidemark.operators.cohorts import ahs_death_table, subject_universe
from tidemark.sources.tables import load, read_raw, table_path

Component = Callable[[SparkSession, str], DataFrame]


def lab_labels(spark: SparkSession, tables_dir: str | dict[str, str]) -> DataFrame | None:
    """Names of lab tests, if ``tables_dir`` gives a path for ``lab_dictionary``."""
    named = isinstance(tables_dir, dict) and "lab_dictionary" in tables_dir
    return load(spark, tables_dir, "lab_dictionary") if named else None


def ahs_codebooks(spark: SparkSession, tables_dir: str | dict[str, str]) -> DataFrame:
    """Vocabularies ``icd10ca`` (diagnoses) and ``cci`` (procedures), which come
    as fixed-width text."""
    lines = read_raw(spark, table_path(tables_dir, "code_lines"))
    book = lambda name: codebook_fixed_width(
        lines.filter(F.col("book") == name).select(F.col("line").alias("value"), F.lit(name).alias("_file"), F.col("line_no").alias("_row")), name
    )
    return book("icd10ca").unionByName(book("cci"))


MIMIC_COMPONENTS: dict[str, Component] = {
    "admissions": lambda spark, d: mimic.mimic_admissions(load(spark, d, "admissions")),
    "eds": lambda spark, d: mimic.mimic_ed_stays(load(spark, d, "edstays")),
    "diagnosis": lambda spark, d: mimic.mimic_hosp_diagnoses(
        load(spark, d, "diagnoses_icd", with_order=True),
        load(spark, d, "admissions", with_order=True),
        codebook_from_versioned(load(spark, d, "icd_dictionary", with_order=True)),
    ),
    "labs": lambda spark, d: mimic.mimic_labs(load(spark, d, "labevents"), lab_labels(spark, d)),
    "medicines": lambda spark, d: mimic.mimic_medications(load(spark, d, "prescriptions")),
    "ecgs": lambda spark, d: mimic.mimic_ecgs(load(spark, d, "ecg_records", with_order=True)),
    "demographics": lambda spark, d: mimic.mimic_demographics(load(spark, d, "patients", with_order=True)),
}

AHS_COMPONENTS: dict[str, Component] = {
    "admissions": lambda spark, d: ahs.ahs_admissions(load(spark, d, "dad")),
    "eds": lambda spark, d: ahs.ahs_ed_visits(load(spark, d, "ed_visits")),
    "diagnosis": lambda spark, d: ahs.ahs_diagnoses(load(spark, d, "dad"), load(spark, d, "ed_visits")),
    "procedures": lambda spark, d: ahs.ahs_procedures(load(spark, d, "dad")),
    "ecgs": lambda spark, d: ahs.ahs_ecgs(load(spark, d, "ecg", with_order=True)),
}

# Components that a build runs only when it names them.
MIMIC_MORE: dict[str, Component] = {
    "procedures": lambda spark, d: mimic.mimic_procedures(
        load(spark, d, "procedures_icd", with_order=True), codebook_from_versioned(load(spark, d, "icd_dictionary", with_order=True), kind="procedure")
    ),
    "ed_diagnosis": lambda spark, d: mimic.mimic_ed_diagnoses(
        load(spark, d, "ed_diagnosis", with_order=True), load(spark, d, "edstays", with_order=True),
        codebook_from_versioned(load(spark, d, "icd_dictionary", with_order=True)),
    ),
    "censor": lambda spark, d: mimic.mimic_censor(load(spark, d, "censor_labels")),
}

AHS_MORE: dict[str, Component] = {
    "labs": lambda spark, d: ahs.ahs_labs(load(spark, d, "lab_results", with_order=True)),
    "medicines": lambda spark, d: ahs.ahs_medications(load(spark, d, "dispenses", with_order=True)),
    "measurements": lambda spark, d: ahs.ahs_ecg_measurements(load(spark, d, "ecg"), load(spark, d, "study_ecgs")),
    "demographics": lambda spark, d: ahs.ahs_demographics(load(spark, d, "study_ecgs", with_order=True)),
    "censor": lambda spark, d: ahs.ahs_censor(ahs_deaths(spark, d)),
}

# The coded components again, with the description of each code.
AHS_DESCRIBED: dict[str, Component] = {
    "diagnosis": lambda spark, d: ahs.ahs_diagnoses(
        load(spark, d, "dad"), load(spark, d, "ed_visits"), vocabulary(ahs_codebooks(spark, d), "icd10ca")
    ),
    "procedures": lambda spark, d: ahs.ahs_procedures(load(spark, d, "dad"), vocabulary(ahs_codebooks(spark, d), "cci")),
}

SOURCES = {
    "mimic": MIMIC_COMPONENTS | MIMIC_MORE,
    "ahs": AHS_COMPONENTS | AHS_MORE,
    "ahs_described": AHS_COMPONENTS | AHS_MORE | AHS_DESCRIBED,
}
DEFAULTS = {"mimic": tuple(MIMIC_COMPONENTS), "ahs": tuple(AHS_COMPONENTS), "ahs_described": tuple(AHS_COMPONENTS | AHS_MORE)}


def ahs_deaths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The resolved death table of every AHS subject."""
    dad = load(spark, tables_dir, "dad", with_order=True)
    return ahs_death_table(subject_universe(dad, load(spark, tables_dir, "ecg")), dad)

# Component of an event, by event type.
COMPONENT_OF_EVENT_TYPE = {
    "encounter.start": "admissions",
    "encounter.end": "admissions",
    "ed.entry": "eds",
    "ed.exit": "eds",
    "ed_visit": "eds",
    "diagnosis": "diagnosis",
    "procedures": "procedures",
    "lab": "labs",
    "medication.order": "medicines",
    "ECG": "ecgs",
    "demographics.birth": "demographics",
    "demographics.sex": "demographics",
    "demographics.death": "censor",
    "medication.dispense": "medicines",
}


def component_of(event_type: Column) -> Column:
    """Component name of an event type (null if unknown)."""
    items = []
    for k, v in COMPONENT_OF_EVENT_TYPE.items():
        items += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*items), event_type)


def cohort_ids(cohort: DataFrame, column: str = "subject_id") -> DataFrame:
    """A cohort table as distinct canonical id text in ``subject_id``."""
    dtype = dict((f.name, f.dataType) for f in cohort.schema.fields)[column]
    return cohort.select(integer_text(F.col(column), dtype).alias("subject_id")).filter(
        F.col("subject_id").isNotNull()
    ).distinct()


def cohort_filter(events: DataFrame, cohort: DataFrame | None) -> DataFrame:
    """Keep events of subjects in ``cohort``; ``None`` keeps everyone and an
    empty cohort keeps no one.  Ids compare as canonical integer text."""
    if cohort is None:
        return events
    return events.join(cohort_ids(cohort), "subject_id", "left_semi")


def first_subjects(events: DataFrame, n: int) -> DataFrame:
    """The first ``n`` distinct non-null subject ids in text order."""
    return (
        events.select("subject_id").filter(F.col("subject_id").isNotNull()).distinct().orderBy("subject_id").limit(n)
    )


def limit_subjects(events: DataFrame, n: int) -> DataFrame:
    """Complete timelines of the first ``n`` subjects (ids in text order)."""
    # At most n ids: a bounded broadcast.
    return events.join(F.broadcast(first_subjects(events, n)), "subject_id", "left_semi")


def build_events(spark: SparkSession, tables_dir: str, source: str, components=None, cohort: DataFrame | None = None,
                 custom: dict[str, Component] | None = None) -> dict[str, DataFrame]:
    """Events per component for one source, cohort applied, in run order.

    ``components`` chooses built-in components by name (default: those in
    :data:`DEFAULTS`); ``tables_dir`` is a folder or maps tables to paths;
    ``custom`` adds user-written ones.
    """
    registry = SOURCES[source]
    names = list(components) if components is not None else list(DEFAULTS[source])
    unknown = [n for n in names if n not in registry]
    if unknown:
        raise KeyError(f"unknown {source} component(s): {', '.join(unknown)}")
    parts = {name: registry[name](spark, tables_dir) for name in names}
    for name, fn in (custom or {}).items():
        parts[name] = fn(spark, tables_dir)
    return {name: cohort_filter(normalize_events(df, keep_extras=False), cohort) for name, df in parts.items()}


def union_events(parts: dict[str, DataFrame] | list[DataFrame]) -> DataFrame:
    """Union-all by column name; missing columns become null, repeats stay."""
    frames = list(parts.values()) if isinstance(parts, dict) else list(parts)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out.select(*EVENT_COLUMNS, *[c for c in out.columns if c not in EVENT_COLUMNS])


def write_flat(events: DataFrame, path: str, max_rows_per_file: int = 100_000) -> None:
    """Write events as Parquet parts of at most ``max_rows_per_file`` rows."""
    events.write.mode("errorifexists").option("maxRecordsPerFile", max_rows_per_file).parquet(path)


def event_summary(events: DataFrame) -> DataFrame:
    """Rows and distinct subjects per component, plus an ``all`` row, in one
    pass over the events."""
    per_subject = events.groupBy(component_of(F.col("event_type")).alias("component"), "subject_id").agg(F.count(F.lit(1)).alias("n"))
    counted = per_subject.rollup("component").agg(
        F.grouping("component").alias("_all"), F.sum("n").alias("rows"), F.count_distinct("subject_id").alias("subjects")
    )
    nothing = events.sparkSession.createDataFrame([("all", 0, 0)], "component string, rows bigint, subjects bigint")
    found = counted.filter("_all = 1 or component is not null").select(
        F.when(F.col("_all") == 1, "all").otherwise(F.col("component")).alias("component"), "rows", "subjects"
    )
    # A table without events has its row as well.
    return found.unionByName(nothing).groupBy("component").agg(F.max("rows").alias("rows"), F.max("subjects").alias("subjects"))


# Kinds that a build summary tells apart: the column of a component and its values.
SUMMARY_KINDS = {"labs": ("code_system", ("LOINC", "AHS_LAB")), "censor": ("code", ("MEDS_DEATH", "MEDS_CENSOR"))}


def build_summary(parts: dict[str, DataFrame], kinds: dict[str, tuple[str, tuple[str, ...]]] = SUMMARY_KINDS) -> DataFrame:
    """``component, kind, rows, subjects`` of a build, each component read once.

    Every component has a row of kind ``all``, and one per kind that ``kinds`` lists for
    it; component ``all`` covers the whole build.  Rows are there even when nothing was
    counted.
    """
    tagged = None
    for name, events in parts.items():
        column, _ = kinds.get(name, ("code", ()))
        part = events.select(F.lit(name).alias("component"), (F.col(column) if name in kinds else F.lit("")).alias("kind"), "subject_id")
        tagged = part if tagged is None else tagged.unionByName(part)
    per_subject = tagged.groupBy("component", "kind", "subject_id").agg(F.count(F.lit(1)).alias("n"))
    whole = lambda c: F.when(F.grouping(c) == 1, "all").otherwise(F.col(c))
    counted = per_subject.rollup("component", "kind").agg(
        whole("component").alias("_component"), whole("kind").alias("_kind"), F.sum("n").alias("_rows"), F.count_distinct("subject_id").alias("_subjects")
    ).select("_component", "_kind", "_rows", "_subjects")
    listed = [("all", "all"), *((name, kind) for name in parts for kind in ("all", *kinds.get(name, ("", ()))[1]))]
    grid = tagged.sparkSession.createDataFrame(listed, "component string, kind string")
    same = (F.col("component") == F.col("_component")) & (F.col("kind") == F.col("_kind"))
    return grid.join(counted, same, "left").select(
        "component", "kind", F.coalesce("_rows", F.lit(0)).cast("bigint").alias("rows"), F.coalesce("_subjects", F.lit(0)).cast("bigint").alias("subjects")
    )
