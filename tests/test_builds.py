"""Builds equal the union of their components, exactly (row multisets)."""

from pyspark.sql import functions as F

from tidemark.functions.schema import EVENT_COLUMNS
from tidemark.jobs import events, extract


def same_rows(a, b):
    assert a.columns == b.columns
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ahs_build_is_union_of_components(spark, tables):
    parts = [extract.ahs_admissions, extract.ahs_ed_visits, extract.ahs_diagnoses, extract.ahs_procedures, extract.ahs_ecgs]
    union = parts[0](spark, tables)
    for p in parts[1:]:
        union = union.unionByName(p(spark, tables))
    same_rows(events.ahs_event_build(spark, tables).select(*EVENT_COLUMNS), union)


def test_admission_details_add_the_class(spark, tables):
    details = extract.admission_details(spark, tables)
    plain = extract.mimic_admissions(spark, tables).unionByName(extract.ahs_admissions(spark, tables))
    same_rows(details.drop("encounter_class"), plain)
    end_without_class = details.filter((F.col("event_type") == "encounter.end") & F.col("encounter_class").isNull())
    mimic_null_locations = extract.mimic_admissions(spark, tables).filter(F.col("code") == "DISCHARGE//HOSP//")
    assert end_without_class.filter(F.col("source_table") == "hosp.admissions").count() == mimic_null_locations.count()


def test_cohort_build_keeps_only_cohort(spark, tables):
    from tidemark.sources.tables import load

    cohort = load(spark, tables, "ecg_records").select("subject_id")
    built = events.mimic_events(spark, tables, cohort=cohort)
    ids = {str(r[0]) for r in cohort.distinct().collect()}
    assert {r[0] for r in built.select("subject_id").distinct().collect()} <= ids
    same_rows(built, events.cohort_filter(spark, tables))


def test_ahs_admissions_match_direct_computation(spark, data_root):
    import os

    import pandas as pd

    from tidemark.operators.ahs import DISPOSITION_LABELS

    for folder in ("sf0.01", "odd"):
        tables = os.path.join(data_root, folder)
        dad = pd.read_parquet(os.path.join(tables, "dad.parquet"))
        want = []
        for row in dad.itertuples(index=False):
            if pd.isna(row.PATID):
                continue
            sid = str(int(row.PATID))
            cat = row.ADMITCAT if row.ADMITCAT in ("N", "U", "L") else "Unknown"
            disp = DISPOSITION_LABELS.get(row.DISP, "Unknown") if isinstance(row.DISP, str) else "Unknown"
            start = None if pd.isna(row.ADMITDATE_DT) else row.ADMITDATE_DT.to_pydatetime()
            end = None if pd.isna(row.DISDATE_DT) else row.DISDATE_DT.to_pydatetime()
            want += [(sid, str(start), "encounter.start", "ADMIT//HOSP//" + cat),
                     (sid, str(end), "encounter.end", "DISCHARGE//HOSP//" + disp)]
        got = [(r["subject_id"], str(r["time"]), r["event_type"], r["code"])
               for r in extract.ahs_admissions(spark, tables).collect()]
        assert sorted(got) == sorted(want), folder


def test_build_summary_counts_every_component(spark, data_root):
    import os

    from tidemark.jobs import cohorts, events, extract

    folder = os.path.join(data_root, "odd")
    jobs = {
        "admissions": extract.ahs_admissions, "eds": extract.ahs_ed_visits, "diagnosis": extract.ahs_diagnoses, "procedures": extract.ahs_procedures,
        "labs": extract.ahs_labs, "medicines": extract.ahs_medications, "ecgs": extract.ahs_ecgs, "ecg_measurements": extract.ahs_ecg_measurements,
        "demographics": extract.ahs_demographics, "censor": cohorts.ahs_censor,
    }
    expected, everyone, total = {}, set(), 0
    for name, job in jobs.items():
        rows = [(r.subject_id, {"labs": r.code_system, "censor": r.code}.get(name)) for r in job(spark, folder).select("subject_id", "code_system", "code").collect()]
        for kind in {"labs": ("all", "LOINC", "AHS_LAB"), "censor": ("all", "MEDS_DEATH", "MEDS_CENSOR")}.get(name, ("all",)):
            some = [s for s, k in rows if kind in ("all", k)]
            expected[name, kind] = (len(some), len(set(some) - {None}))
        everyone, total = everyone | {s for s, _ in rows}, total + len(rows)
    expected["all", "all"] = (total, len(everyone - {None}))
    assert {(r.component, r.kind): (r.rows, r.subjects) for r in events.ahs_build_summary(spark, folder).collect()} == expected


def test_summaries_of_nothing(spark):
    from tidemark.functions.schema import EVENT_SCHEMA
    from tidemark.plans import build

    none = spark.createDataFrame([], EVENT_SCHEMA)
    assert [tuple(r) for r in build.event_summary(none).collect()] == [("all", 0, 0)]
    assert sorted(tuple(r) for r in build.build_summary({"labs": none}).collect()) == [("all", "all", 0, 0), ("labs", "AHS_LAB", 0, 0), ("labs", "LOINC", 0, 0), ("labs", "all", 0, 0)]
