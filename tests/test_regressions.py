"""Rows that once went wrong: ids, appended streams, CSV input, histories."""

import datetime as dt
import gzip
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tidemark.functions import exprs
from tidemark.functions.schema import EVENT_COLUMNS, normalize_events
from tidemark.jobs import cohorts, events
from tidemark.operators import ahs, exposure, mimic, review, temporal
from tidemark.plans import build
from tidemark.sources.tables import conform, read_raw

T0 = dt.datetime(2020, 1, 1)
LABS = "labevent_id bigint, subject_id bigint, hadm_id bigint, itemid bigint, charttime timestamp_ntz, value string, valuenum double, valueuom string"


def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def lab_file(spark, path, first, n=3):
    rows = [(first + i, 100 + i, None, 50000, T0 + dt.timedelta(hours=first + i), "1.5", None, "mg") for i in range(n)]
    spark.createDataFrame(rows, LABS).coalesce(1).write.parquet(path)


def test_double_ids_become_integer_text(spark):
    one = spark.createDataFrame([(10000034.0, T0, "x", "C", 2.0)], "subject_id double, time timestamp_ntz, event_type string, code string, encounter_id double")
    row = normalize_events(one).first()
    assert (row.subject_id, row.encounter_id) == ("10000034", "2")
    labs = spark.createDataFrame([(10000034.0, T0, "K", "4", "f", 1)], "PATID double, TEST_VRFY_DTTM timestamp_ntz, TEST_CD string, TEST_RSLT string, _file string, _row bigint")
    assert ahs.ahs_labs(labs).first().subject_id == "10000034"
    drugs = spark.createDataFrame(
        [(10000034.0, T0, " C10AA05 ", 30.0, "TAB", 30.0, "f", 1)],
        "PATID double, DSPN_DATE timestamp_ntz, SUPP_DRUG_ATC_CODE string, DSPN_AMT_QTY double, DSPN_AMT_UNT_MSR_CD string, DSPN_DAY_SUPPLY_QTY double, _file string, _row bigint",
    )
    row = ahs.ahs_medications(drugs).first()
    assert (row.subject_id, row.code, row.value_num, row.value_text) == ("10000034", "MEDICINE//ATC//C10AA05", "30.0", "amt=30.0 | unit=TAB | day_supply=30")
    people = spark.createDataFrame([(10000034.0, T0, 2020, "f", "f", 1)], "PATID double, DOB timestamp_ntz, Birth_Year int, SEX string, _file string, _row bigint")
    assert {(r.subject_id, r.code) for r in ahs.ahs_demographics(people).collect()} == {("10000034", "MEDS_BIRTH"), ("10000034", "GENDER//F")}


def test_numbers_as_text(spark):
    values = ["12.5", "0071", "1343.0", "0", "000", "5.107901e+10", "9" * 40, "-7.0", "A12", " ", None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = df.select("i", exprs.normalize_ndc(F.col("v")), exprs.integer_text(F.col("v"))).orderBy("i").collect()
    assert [r[1] for r in got] == ["12", "71", "1343", "0", "0", "51079010000", "9" * 40, "-7", "A12", None, None]
    assert [r[2] for r in got] == ["12.5", "71", "1343", "0", "0", "5.107901e+10", "9" * 40, "-7", "A12", None, None]


def test_many_lab_files_are_streamed_together(spark):
    tables = folder()
    rows = [(i, 100 + i % 3, None, 50000, T0 + dt.timedelta(hours=i), "1.5", None, "mg") for i in range(12)]
    spark.createDataFrame(rows, LABS).repartition(6).write.parquet(f"{tables}/labevents.parquet")
    labs = events.lab_stream_ingest(spark, tables)
    assert labs.count() == 12
    root = labs.inputFiles()[0].split("/data/")[0]
    assert len(os.listdir(f"{root.removeprefix('file://')}/_checkpoints/labs-stream/commits")) <= 2  # a batch and its checksum


def test_examples_are_limited_before_the_shuffle(spark):
    table = spark.createDataFrame([(str(i), T0, "lab", "LAB//X") for i in range(9)], "subject_id string, time timestamp_ntz, event_type string, code string")
    plan = review.examples_per_prefix(table)
    assert [r.subject_id for r in plan.orderBy("rank").collect()] == ["0", "1", "2"]
    assert "WindowGroupLimit" in plan._jdf.queryExecution().executedPlan().toString()


def test_procedures_and_emergency_diagnoses_have_texts(spark):
    book = spark.createDataFrame([("procedure_10", "02", "A  heart | operation", 1), ("diagnosis_10", "I10", "Hypertension", 2)], "vocabulary string, code string, description string, ordinal bigint")
    done = spark.createDataFrame([(5, 6, 1, T0, "021 ", 10)], "subject_id bigint, hadm_id bigint, seq_num int, chartdate timestamp_ntz, icd_code string, icd_version int")
    row = mimic.mimic_procedures(done, book).first()
    assert (row.subject_id, row.code, row.value_text, row.time) == ("5", "PROCEDURE//ICD//10//021", "A heart; operation", T0)
    stays = spark.createDataFrame([(5, 9, T0, T0, "f", 1)], "subject_id bigint, stay_id bigint, intime timestamp_ntz, outtime timestamp_ntz, _file string, _row bigint")
    seen = spark.createDataFrame([(9, 2, "I10", 10)], "stay_id bigint, seq_num int, icd_code string, icd_version int")
    row = mimic.mimic_ed_diagnoses(seen, stays, book).first()
    assert (row.subject_id, row.value_num, row.value_text, row.time) == ("5", "2", "Hypertension", T0)


def test_lab_labels(spark):
    labs = conform(spark.createDataFrame([(1, 2, None, 50, T0, "5 mg", None, None), (2, 2, None, 51, T0, "x", None, None), (3, 2, None, 50, T0, None, 1.0, None)], LABS), "labevents")
    labels = spark.createDataFrame([(50, "Test 50")], "itemid bigint, label string")
    got = {r.provenance_id: r.value_text for r in mimic.mimic_labs(labs, labels).collect()}
    assert got == {"1": "label=Test 50 | raw=5 mg", "2": "x", "3": "label=Test 50"}


def test_gzip_csv_in_another_time_zone(spark, tables):
    paths = {n: os.path.join(tables, f"{n}.parquet") for n in ("admissions", "edstays", "icd_dictionary")}
    raw = spark.read.parquet(os.path.join(tables, "diagnoses_icd.parquet")).toPandas()
    paths["diagnoses_icd"] = f"{folder()}/diagnoses.csv.gz"
    with gzip.open(paths["diagnoses_icd"], "wt") as out:
        raw.to_csv(out, index=False)
    adm = f"{folder()}/admissions.csv.gz"
    with gzip.open(adm, "wt") as out:
        spark.read.parquet(paths["admissions"]).toPandas().to_csv(out, index=False)
    plain = build.union_events(build.build_events(spark, tables, "mimic", ["admissions", "diagnosis"]))
    expected = sorted(map(str, plain.collect()))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Edmonton")
    try:
        from_csv = build.union_events(build.build_events(spark, paths | {"admissions": adm}, "mimic", ["admissions", "diagnosis"]))
        assert sorted(map(str, from_csv.collect())) == expected
        times = spark.createDataFrame([("2015-03-08 02:30:00",), ("2015-03-08 02:30:00Z",), ("2015-03-08T02:30:00.5+01:00",)], "dischtime string")
        rest = times.selectExpr("1 subject_id", "2 hadm_id", "dischtime admittime", "dischtime")
        got = [r.admittime for r in conform(rest, "admissions").collect()]
        assert got == [dt.datetime(2015, 3, 8, 2, 30)] * 2 + [dt.datetime(2015, 3, 8, 1, 30, 0, 500_000)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_csv_rows_keep_their_order(spark):
    path = f"{folder()}/t.csv"
    with open(path, "w") as out:
        out.write('a,b\n1,"line\nbreak"\n2,\n3,""\n')
    rows = read_raw(spark, path, with_order=True).orderBy("_row").collect()
    assert [(r.a, r.b) for r in rows] == [("1", "line\nbreak"), ("2", None), ("3", "")]


def test_more_components_can_be_named(spark, tables):
    parts = build.build_events(spark, tables, "ahs", ["labs", "medicines", "measurements", "demographics", "censor"])
    assert all(df.columns == list(EVENT_COLUMNS) and df.limit(1).count() == 1 for df in parts.values())
    summary = {r.component for r in build.event_summary(build.union_events([parts["medicines"], parts["censor"]])).collect()}
    assert summary == {"medicines", "censor", "all"}


def test_custom_component_passes_cohort_and_union(spark, tables):
    own = lambda s, d: s.createDataFrame([(1.0, T0, "own", "X"), (2.0, T0, "own", "Y")], "subject_id double, time timestamp_ntz, event_type string, code string")
    parts = build.build_events(spark, tables, "mimic", [], spark.createDataFrame([(2,)], "subject_id bigint"), {"own": own})
    assert [(r.subject_id, r.code) for r in build.union_events(parts).collect()] == [("2", "Y")]


def test_censor_sets_and_deaths(spark, tables):
    labels = spark.createDataFrame([(1, T0, " True "), (2, T0, "0")], "patient_id bigint, censor_time timestamp_ntz, death_event string")
    assert {(r.subject_id, r.code) for r in mimic.mimic_censor(labels).collect()} == {("1", "MEDS_DEATH"), ("2", "MEDS_CENSOR")}
    sets = {r.set_name: r.n for r in cohorts.record_sets(spark, tables).groupBy("set_name").agg(F.count_distinct("ecg_id").alias("n")).collect()}
    assert sets["full"] == sets["development"] + sets["holdout"] and min(sets.values()) > 0
    people = cohorts.attach_deaths(spark, tables)
    assert people.count() == people.select("PATID").distinct().count() > 0 and "death_date" in people.columns


def test_supply_periods_by_day(spark):
    rng = random.Random(3)
    rows = [(p, T0 + dt.timedelta(days=rng.randrange(120)), rng.choice(["A", " B "]), float(rng.choice([0, 1, 5, 10.5]))) for p in (1, 2) for _ in range(30)]
    rows += [(1, None, "A", 5.0), (None, T0, "A", 5.0), (1, T0, None, 5.0), (1, T0, "A", float("nan"))]
    table = spark.createDataFrame(rows, "PATID bigint, DSPN_DATE timestamp_ntz, SUPP_DRUG_ATC_CODE string, DSPN_DAY_SUPPLY_QTY double")
    covered = {}
    for p, day, code, n in rows:
        if None not in (p, day, code) and n >= 1:
            covered.setdefault((p, code.strip()), set()).update(day.date() + dt.timedelta(days=k) for k in range(int(n)))
    got = {}
    for r in exposure.drug_exposure_periods(table).collect():
        days = {r.start_date + dt.timedelta(days=k) for k in range(r.covered_days)}
        assert max(days) == r.end_date and r.end_date + dt.timedelta(days=1) not in covered[r.PATID, r.atc_code]
        got.setdefault((r.PATID, r.atc_code), set()).update(days)
    assert got == covered


def test_latest_labs_by_brute_force(spark):
    rng = random.Random(4)
    tracings = [(p, f"N'e{p}{i}'", T0 + dt.timedelta(days=rng.randrange(900))) for p in (1, 2) for i in range(8)]
    labs = [(str(p), T0 + dt.timedelta(days=rng.randrange(900)), rng.choice("AB"), str(float(i)), str(i)) for p in (1, 2) for i in range(40)]
    labs += [(str(p), t, "A", "77.0", "99") for p, _, t in tracings[:3]]
    ecg = spark.createDataFrame(tracings, "PATID bigint, ecgId string, dateAcquired timestamp_ntz")
    table = spark.createDataFrame(labs, "subject_id string, time timestamp_ntz, code string, value_num string, provenance_id string").withColumns({"comparator": F.lit(None).cast("string"), "unit": F.lit("u")})
    got = {(r.PATID, r.ecg_id, r.code): (r.lab_time, r.value_num) for r in exposure.latest_labs(ecg, table).collect()}
    expected = {}
    for p, e, at in tracings:
        for code in "AB":
            near = [(t, int(n), float(v)) for s, t, c, v, n in labs if s == str(p) and c == code and at - dt.timedelta(days=365) <= t < at]
            if near:
                expected[p, e[2:-1], code] = (max(near)[0], max(near)[2])
    assert got == expected


def test_history_flags_by_brute_force(spark):
    rng = random.Random(5)
    episodes = [(f"{p}_{i}", p, (start := T0 + dt.timedelta(days=rng.randrange(4000))), start + dt.timedelta(days=rng.randrange(-1, 90))) for p in range(6) for i in range(12)]
    marked = {e[0] for e in episodes if rng.random() < 0.15}
    ecg = [(p, e, s + dt.timedelta(hours=5), e) for e, p, s, _ in episodes]
    table = spark.createDataFrame(episodes, "episode_order string, PATID bigint, start_date timestamp_ntz, end_date timestamp_ntz")
    got = temporal.history_flag(
        spark.createDataFrame(ecg, "PATID bigint, ecgId string, dateAcquired timestamp_ntz, episode_order string"), table,
        spark.createDataFrame([(m,) for m in marked], "episode_order string"),
    ).collect()
    ends = {e: end for e, _, _, end in episodes}
    for r in got:
        since = r.dateAcquired.replace(year=r.dateAcquired.year - 5, day=min(r.dateAcquired.day, 28) if r.dateAcquired.month == 2 else r.dateAcquired.day)
        hit = any(p == r.PATID and e in marked and s <= ends[r.ecgId] and end >= since for e, p, s, end in episodes)
        assert r.has_history == hit, r
