"""The mortality study and the described AHS store on small made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.jobs import events
from tidemark.operators import ahs, study
from tidemark.plans import build
from tidemark.sources.tables import TABLE_COLUMNS

DAY = dt.timedelta(days=1)
T0 = dt.datetime(2020, 1, 1)


def test_sets_first_ecg_and_labels(spark):
    ecg = spark.createDataFrame(
        [(1, "N'b'", T0), (1, "N'b'", T0), (1, "a", T0), (1, "c", T0 - DAY), (2, "d", T0), (2, "x", T0), (None, "a", T0), (3, "e", None)],
        "PATID bigint, ecgId string, dateAcquired timestamp_ntz",
    )
    sets = [("holdout", i) for i in "abe"] + [("development", i) for i in "cd"] + [("full", i) for i in "abcde"]
    rows = study.study_rows(ecg, spark.createDataFrame(sets, "set_name string, ecg_id string"))
    got = {(r.PATID, r.ecg_id): (r.set_name, r.first_ecg) for r in rows.collect()}
    assert got == {
        (1, "a"): ("Holdout set", True), (1, "b"): ("Holdout set", False), (1, "c"): ("Development set", False), (2, "d"): ("Development set", False),
    }
    people = spark.createDataFrame(
        [("1", T0 - 365.25 * DAY, "demographics.birth", "MEDS_BIRTH"), ("1", None, "demographics.sex", "GENDER//F")],
        "subject_id string, time timestamp_ntz, event_type string, code string",
    )
    deaths = spark.createDataFrame([(1, T0 + 30.9 * DAY), (2, None)], "PATID bigint, death_date timestamp_ntz")
    known = {r.ecg_id: (r.age, r.sex, r.death_30d, r.death_365d) for r in study.with_outcomes(rows, people, deaths).collect()}
    assert known["a"] == (1.0, "F", 1, 1) and known["c"][2:] == (0, 1) and known["d"] == (None, None, 0, 0)


def test_characteristics_of_an_empty_study(spark):
    empty = spark.createDataFrame(
        [], "PATID bigint, set_name string, first_ecg boolean, age double, sex string, death_30d int, death_365d int, has_EHR_1yr_lookback boolean"
    )
    rows = study.study_characteristics(empty).collect()
    assert {r.set_name for r in rows} == set(study.SETS)
    assert all(r.n_ecgs == r.n_subjects == r.n_labelled_30d == 0 and r.mean_age is None and r.pct_female is None for r in rows)


def test_codes_take_the_description_of_their_longest_known_prefix(spark):
    columns = {c: kind for c, kind, _ in TABLE_COLUMNS["ed_visits"]}
    visit = {"PATID": 1, "VISIT_DATE_DT": T0, "DXCODE1": "I109 ", "DXCODE2": "J45", "DXCODE3": "K1", "DXCODE4": "Z9"}
    ed = spark.createDataFrame([tuple(visit.get(c) for c in columns)], ", ".join(f"{c} {k}" for c, k in columns.items()))
    dad = spark.createDataFrame([], ", ".join(f"{c} {k}" for c, k, _ in TABLE_COLUMNS["dad"]))
    book = spark.createDataFrame([("I10", "High  blood | pressure"), ("I1", "no"), ("J45", "Unknown Code"), ("K1", "")], "code string, description string")
    got = {r.code.split("//")[-1]: r.value_text for r in ahs.ahs_diagnoses(dad, ed, book).collect()}
    assert got == {"I109": "High blood; pressure", "J45": None, "K1": None, "Z9": None}


@pytest.mark.slow
def test_described_store_holds_every_event_once(spark, tables):
    stored = events.ahs_patient_store(spark, tables, ["diagnosis", "procedures", "censor"])
    plain = build.union_events(build.build_events(spark, tables, "ahs", ["diagnosis", "procedures", "censor"]))
    bare = lambda df: df.select(*[c for c in plain.columns if c != "value_text"])
    assert bare(stored).exceptAll(bare(plain)).isEmpty() and bare(plain).exceptAll(bare(stored)).isEmpty()
    coded = stored.filter("event_type in ('diagnosis', 'procedures')").agg(F.count("value_text") / F.count(F.lit(1))).first()[0]
    assert coded > 0.5


def test_history_features_by_brute_force(spark, data_root):
    import os
    from collections import defaultdict

    from tidemark.jobs import cohorts, extract
    from tidemark.sources.tables import load

    folder = os.path.join(data_root, "odd")
    ecgs = [tuple(r) for r in cohorts.ecg_study_table(spark, folder).select("PATID", "ecg_id", "ecg_time", "set_name").collect()]
    events = {(int(r.subject_id), r.code, r.time) for job in (extract.ahs_labs, extract.ahs_medications) for r in job(spark, folder).collect()}
    for row in load(spark, folder, "ed_visits").collect():
        events |= {(row.PATID, f"DIAGNOSIS//ICD10CA//{row[f'DXCODE{i}'].strip()}", row.VISIT_DATE_DT) for i in range(1, 11) if (row[f"DXCODE{i}"] or "").strip()}
    for row in load(spark, folder, "dad").filter("ADMITDATE_DT is not null").collect():
        events |= {(row.PATID, f"DIAGNOSIS//ICD10CA//{row[f'DXCODE{i}'].strip()}", row.DISDATE_DT) for i in range(1, 26) if (row[f"DXCODE{i}"] or "").strip()}
    of_subject = defaultdict(list)
    for subject, code, time in events:
        if subject is not None and time is not None:
            of_subject[subject].append((code, time))
    found, holders = {}, defaultdict(set)
    for subject, ecg, at, name in ecgs:
        times = defaultdict(list)
        for code, time in of_subject[subject]:
            if at - dt.timedelta(days=365) <= time < at:
                times[code].append(time)
        for code, some in times.items():
            found[subject, ecg, at, name, code] = (len({t.date() for t in some}), (at - max(some)) / dt.timedelta(days=1))
            if name == "Development set":
                holders[code].add(subject)
    subjects = {e[0] for e in ecgs if e[3] == "Development set"}
    expected = {key: value for key, value in found.items() if 100 * len(holders[key[4]]) >= len(subjects)}
    assert 0 < len(expected) < len(found)
    got = {tuple(r)[:5]: tuple(r)[5:] for r in cohorts.ecg_history_features(spark, folder).collect()}
    assert got.keys() == expected.keys()
    assert all(n == expected[k][0] and abs(d - expected[k][1]) < 1e-9 for k, (n, d) in got.items())
