"""Positions, first rows per key, subject limits and splits."""

# Every patient, stay, code and time in this file is made up for the tests.

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from tidemark.jobs.cohorts import load_split, save_split
from tidemark.operators import cohorts
from tidemark.operators.ordering import first_per_key, timeline_order, with_position
from tidemark.plans.build import cohort_filter, limit_subjects

T0 = dt.datetime(2150, 1, 1)


def test_with_position_is_dense_and_ordered(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7919 % 5000).alias("k"))
    got = with_position(df, [F.col("k").asc()]).collect()
    assert sorted(r["position"] for r in got) == list(range(1, 5001))
    assert all(r["position"] == r["k"] + 1 for r in got)


def test_timeline_order_nulls_last_and_text_ids(spark):
    rows = [("9", T0, "lab", "A"), ("10", T0, "lab", "A"), ("9", None, "demographics.sex", "G"),
            ("9", T0, "lab", None), ("9", T0, "lab", "A")]
    df = spark.createDataFrame(rows, "subject_id string, time timestamp_ntz, event_type string, code string")
    got = [(r["subject_id"], r["time"], r["code"]) for r in timeline_order(df).orderBy("position").collect()]
    assert got == [("10", T0, "A"), ("9", T0, "A"), ("9", T0, "A"), ("9", T0, None), ("9", None, "G")]


def test_first_per_key_follows_order(spark):
    df = spark.createDataFrame([(1, "b", 2), (1, "a", 1), (2, "c", 5)], "k int, v string, o int")
    got = {r["k"]: r["v"] for r in first_per_key(df, "k", F.col("o"), ["v"]).collect()}
    assert got == {1: "a", 2: "c"}


def test_limit_and_cohort(spark):
    rows = [(str(s), T0, "lab", "C") for s in (1001, 1002, 1001, 1003, 10)]
    ev = spark.createDataFrame(rows, "subject_id string, time timestamp_ntz, event_type string, code string")
    assert sorted(r[0] for r in limit_subjects(ev, 1).collect()) == ["10"]
    assert sorted(r[0] for r in limit_subjects(ev, 2).collect()) == ["10", "1001", "1001"]
    ids = spark.createDataFrame([(1001.0,), (None,)], "subject_id double")
    assert sorted(r[0] for r in cohort_filter(ev, ids).collect()) == ["1001", "1001"]
    assert cohort_filter(ev, spark.createDataFrame([], "subject_id string")).count() == 0
    assert cohort_filter(ev, None).count() == 5


def test_random_split_exact_and_reproducible(spark):
    ids = spark.range(0, 1001, numPartitions=5).select(F.col("id").cast("string").alias("patient_id"))
    a = cohorts.split_random(ids, 0.6, 42)
    b = cohorts.split_random(ids.repartition(3), 0.6, 42)
    c = cohorts.split_random(ids, 0.6, 7)
    dev = {r[0] for r in a.filter("split = 'development'").collect()}
    assert len(dev) == 600 and a.count() == 1001
    assert dev == {r[0] for r in b.filter("split = 'development'").collect()}
    assert dev != {r[0] for r in c.filter("split = 'development'").collect()}
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stored = save_split(spark, a, path + "/s", 42, 0.6)
    assert sorted(map(tuple, load_split(spark, path + "/s").collect())) == sorted(map(tuple, stored.collect()))


def test_horizon_labels_boundaries(spark):
    t = T0
    rows = [(1, t, t + dt.timedelta(days=30), True), (2, t, t + dt.timedelta(days=30, hours=23), True),
            (3, t, t + dt.timedelta(days=31), True), (4, t, t - dt.timedelta(days=2), True),
            (5, t, t + dt.timedelta(days=10), False), (6, None, t, True)]
    df = spark.createDataFrame(rows, "patient_id bigint, ecg_time timestamp_ntz, event_time timestamp_ntz, death_event boolean")
    got = {(r["patient_id"], r["horizon_days"]): r["death_label"] for r in cohorts.horizon_labels(df).collect()}
    assert got[(1, 30)] == 1 and got[(2, 30)] == 1 and got[(3, 30)] == 0 and got[(4, 30)] == 1
    assert (5, 30) not in got and (6, 30) not in got and got[(3, 365)] == 1


def test_file_position_across_files_and_blocks(spark):
    from tidemark.operators.ordering import file_position

    rows = [(f, i, (i * 7 + len(f)) % 5) for f in ("b.parquet", "a.parquet", "c.parquet") for i in range(0, 23)]
    df = spark.createDataFrame(rows, "_file string, _row bigint, v int").repartition(4)
    kept = df.filter(F.col("v") != 0)
    got = {(r["_file"], r["_row"]): r["p"] for r in file_position(kept, "p", block_rows=4).collect()}
    ordered = sorted((f, i) for f, i, v in rows if v != 0)
    assert got == {key: n for n, key in enumerate(ordered, start=1)}


def test_death_sources_by_priority(spark):
    t = dt.datetime(2015, 1, 1)
    subjects = spark.createDataFrame([(1,), (2,), (3,), (4,)], "PATID bigint")
    vital = spark.createDataFrame([(1.0, t, "v", 0)], "PATID double, DETHDATE timestamp_ntz, _file string, _row bigint")
    registry = spark.createDataFrame(
        [(1.0, "1", None, t + dt.timedelta(days=5), "r", 0), (2.0, "0", " Died ", t + dt.timedelta(days=9), "r", 1),
         (3.0, "0", "moved", t, "r", 2)],
        "PATID double, DEATH_IND string, PERS_REAP_END_RSN_CODE_GRP string, PERS_REAP_END_DT timestamp_ntz, _file string, _row bigint",
    )
    dad = spark.createDataFrame(
        [(2.0, " 7", t, "d", 0), (3.0, "07", t, "d", 1), (3.0, "10", t + dt.timedelta(days=3), "d", 2),
         (3.0, "8", t - dt.timedelta(days=3), "d", 3)],
        "PATID double, DISP string, DISDATE_DT timestamp_ntz, _file string, _row bigint",
    )
    sources = [("vital_status", cohorts.vital_status_deaths(vital)), ("registry", cohorts.registry_deaths(registry))]
    got = {r["PATID"]: (r["death_source"], r["death_date"]) for r in cohorts.ahs_death_table(subjects, dad, sources).collect()}
    assert got[1] == ("vital_status", t)
    assert got[2] == ("registry", t + dt.timedelta(days=9))
    assert got[3] == ("DAD", t + dt.timedelta(days=3))  # the first dated row in file order, not the earliest
    assert got[4] == (None, None)


def test_feature_table_lists_native_or_json(spark, tmp_path):
    from tidemark.sources.sinks import write_feature_table

    df = spark.createDataFrame([("e1", ["A", "B"]), ("e2", [])], "episode_order string, dx_codes array<string>")
    write_feature_table(df, str(tmp_path / "native"))
    write_feature_table(df, str(tmp_path / "json"), lists_as_json=True)
    native = {r[0]: list(r[1]) for r in spark.read.parquet(str(tmp_path / "native")).collect()}
    text = {r[0]: r[1] for r in spark.read.parquet(str(tmp_path / "json")).collect()}
    assert native == {"e1": ["A", "B"], "e2": []} and text == {"e1": '["A","B"]', "e2": "[]"}


def test_examples_per_prefix_with_copies_and_short_groups(spark):
    from tidemark.operators.review import examples_per_prefix

    rows = [("2", T0, "lab", "LAB//1"), ("1", T0, "lab", "LAB//2"), ("1", T0, "lab", "LAB//2"),
            ("1", None, "lab", "LAB//0"), ("5", T0, "x", "SOLO"), ("3", T0, "lab", None)]
    ev = spark.createDataFrame(rows, "subject_id string, time timestamp_ntz, event_type string, code string")
    got = sorted((r["prefix"], r["rank"], r["subject_id"], r["code"]) for r in examples_per_prefix(ev).collect())
    assert got == [("LAB", 1, "1", "LAB//2"), ("LAB", 2, "1", "LAB//2"), ("LAB", 3, "1", "LAB//0"), ("SOLO", 1, "5", "SOLO")]


def test_rows_are_computed_once_before_they_are_numbered(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(value):
        seen.add(1)
        return -value

    got = with_position(spark.range(500).select(counted("id").alias("k")), [F.col("k").asc()]).orderBy("position").collect()
    assert [(r.k, r.position) for r in got] == [(i - 499, i + 1) for i in range(500)]
    assert seen.value == 500
