"""Raw tables read through their declared columns."""

# Every patient, stay, code and time in this file is made up for the tests.

import datetime as dt

import pytest

from tidemark.functions.schema import MissingColumnsError
from tidemark.sources.tables import read_table


def test_csv_values_are_cast_and_bad_values_become_null(spark, tmp_path):
    path = tmp_path / "admissions.csv"
    # Made-up admissions, some with unusable ids and times.
    path.write_text(
        "subject_id,hadm_id,admittime,dischtime,admission_type,extra\n"
        "1343.0,0071,2150-01-02 03:04:05,2150-01-05 00:00:00,URGENT,x\n"
        "P001,72,not a time,,ELECTIVE,y\n",
        encoding="utf-8",
    )
    rows = read_table(spark, str(path), "admissions").orderBy("hadm_id").collect()
    assert [(r["subject_id"], r["hadm_id"]) for r in rows] == [(1343, 71), (None, 72)]
    assert rows[0]["admittime"] == dt.datetime(2150, 1, 2, 3, 4, 5) and rows[1]["admittime"] is None
    assert rows[1]["dischtime"] is None and rows[0]["deathtime"] is None
    assert "extra" not in rows[0].asDict()


def test_missing_required_columns_are_named(spark, tmp_path):
    path = tmp_path / "labs.csv"
    path.write_text("labevent_id,value\n1,5\n", encoding="utf-8")
    with pytest.raises(MissingColumnsError) as err:
        read_table(spark, str(path), "labevents")
    for name in ("subject_id", "itemid", "charttime"):
        assert name in str(err.value)


def test_column_names_match_in_any_case(spark, tmp_path):
    path = tmp_path / "episodes.csv"
    path.write_text("EPISODE_ORDER,patid,Start_Date,TYPE\n8000000001_1,8000000001.0,2015-01-01 00:00:00,INP\n", encoding="utf-8")
    row = read_table(spark, str(path), "episodes").first()
    assert (row["episode_order"], row["PATID"], row["type"]) == ("8000000001_1", 8000000001, "INP")


def test_plain_csv_is_split_and_keeps_its_order(spark, tmp_path):
    from tidemark.operators.ordering import file_position
    from tidemark.sources.tables import PlainCsv, load

    lines = [f'{i},"Test {i}, number {i}"' for i in range(20_000)]
    (tmp_path / "labels.csv").write_text("\n".join(["itemid,label", *lines]))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        table = load(spark, {"lab_dictionary": PlainCsv(str(tmp_path / "labels.csv"))}, "lab_dictionary", with_order=True)
        assert table.rdd.getNumPartitions() > 5
        rows = file_position(table).select("_pos", "itemid", "label").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted(map(tuple, rows)) == [(i + 1, i, f"Test {i}, number {i}") for i in range(20_000)]
