"""Extractors on small hand-built tables with odd rows."""

# Every patient, stay, code and time in this file is made up for the tests.

import datetime as dt

from pyspark.sql import functions as F

from tidemark.operators import ahs, mimic
from tidemark.sources.tables import conform

T0 = dt.datetime(2150, 3, 1, 8, 30)


def test_mimic_labs_values_and_comparators(spark):
    raw = spark.createDataFrame(
        [(1, 10, 5, 50912, T0, "95", 95.0, "mg/dL"), (2, 10, None, 50912, T0, "<0.10", None, " mg "),
         (3, None, None, 50912, T0, "7", 7.0, None), (4, 11, None, 50800, T0, "pH 7.4", float("nan"), "nan"),
         (5, 11, None, 50800, T0, "___", None, None)],
        "labevent_id bigint, subject_id bigint, hadm_id bigint, itemid bigint, charttime timestamp_ntz, "
        "value string, valuenum double, valueuom string",
    )
    rows = {r["provenance_id"]: r for r in mimic.mimic_labs(conform(raw, "labevents")).collect()}
    assert set(rows) == {"1", "2", "4", "5"}
    assert float(rows["1"]["value_num"]) == 95.0 and rows["1"]["encounter_id"] == "5"
    assert rows["2"]["comparator"] == "<" and float(rows["2"]["value_num"]) == 0.1 and rows["2"]["unit"] == "mg"
    assert float(rows["4"]["value_num"]) == 7.4 and rows["4"]["unit"] is None
    assert rows["5"]["value_num"] is None and rows["2"]["code"] == "LAB//MIMIC//50912"


def test_admissions_keep_every_row(spark):
    raw = spark.createDataFrame(
        [(1, 7, T0, None, None, "URGENT", None, 0), (1, 7, T0, None, None, "URGENT", None, 0)],
        "subject_id bigint, hadm_id bigint, admittime timestamp_ntz, dischtime timestamp_ntz, deathtime timestamp_ntz, "
        "admission_type string, discharge_location string, hospital_expire_flag int",
    )
    out = mimic.mimic_admissions(conform(raw, "admissions")).collect()
    assert len(out) == 4
    assert sorted({r["code"] for r in out}) == ["ADMIT//HOSP//URGENT", "DISCHARGE//HOSP//"]


def test_demographics_first_row_and_old_birth(spark):
    raw = spark.createDataFrame(
        [(1, " f", 60, 2150, None, "a", 0), (1, "M", 61, 2150, None, "a", 1), (2, None, 300, 2150, None, "a", 2)],
        "subject_id bigint, gender string, anchor_age bigint, anchor_year bigint, dod timestamp_ntz, _file string, _row bigint",
    )
    rows = sorted((r["subject_id"], r["code"], str(r["time"]), r["value_text"]) for r in mimic.mimic_demographics(conform(raw, "patients")).collect())
    assert rows == [
        ("1", "GENDER//F", "None", "gender=f"),
        ("1", "MEDS_BIRTH", "2090-01-01 00:00:00", "source=anchor_year-anchor_age | estimated"),
        ("2", "GENDER//O", "None", None),
    ]


def _dad(spark, rows):
    cols = ["PATID double", "ADMITDATE_DT timestamp_ntz", "DISDATE_DT timestamp_ntz", "ADMITCAT string", "DISP string",
            "DXCODE1 string", "PROCCODE1 string", "PROCSTDT1_DT timestamp_ntz", "PROCCODE2 string", "PROCCODE3 string"]
    return conform(spark.createDataFrame(rows, ", ".join(cols)), "dad")


def test_ahs_admissions_categories_and_dispositions(spark):
    dad = _dad(spark, [(8000000003.0, T0, None, "U", "7", None, None, None, None, None),
                       (8000000004.0, T0, T0, " u", "07", None, None, None, None, None),
                       (None, T0, T0, "L", "1", None, None, None, None, None)])
    rows = sorted((r["subject_id"], r["code"]) for r in ahs.ahs_admissions(dad).collect())
    assert [s for s, _ in rows] == ["8000000003"] * 2 + ["8000000004"] * 2
    assert rows[0][1] == "ADMIT//HOSP//U" and rows[2][1] == "ADMIT//HOSP//Unknown"
    assert rows[1][1].startswith("DISCHARGE//HOSP//DAA (died after arrival)")
    assert rows[3][1].startswith("DISCHARGE//HOSP//Admitted into reporting facility")


def test_ahs_procedure_slots(spark):
    dad = _dad(spark, [(1.0, T0, T0, "U", "1", " I10 ", "1AB", T0 + dt.timedelta(days=1), "2CD", None)])
    rows = sorted((r["value_num"], r["code"], r["time"]) for r in ahs.ahs_procedures(dad).collect())
    assert rows == [("1", "PROCEDURE//CCI//1AB", T0 + dt.timedelta(days=1)), ("2", "PROCEDURE//CCI//2CD", T0)]
    dx = ahs.ahs_diagnoses(dad, conform(spark.createDataFrame([], "PATID bigint, VISIT_DATE_DT timestamp_ntz"), "ed_visits"))
    assert [r["code"] for r in dx.collect()] == ["DIAGNOSIS//ICD10CA//I10"]


def test_ahs_labs_crosswalk(spark):
    labs = spark.createDataFrame(
        [(1.0, T0, bytearray(b"HGB"), bytearray(b"110"), None, "a", 0),
         (1.0, T0, bytearray(b"XYZ"), bytearray(b"<0.10"), None, "a", 1),
         (None, T0, bytearray(b"HGB"), bytearray(b"1"), None, "a", 2),
         (2.0, T0, bytearray(b"k"), bytearray(b"abc"), bytearray(b" "), "a", 3)],
        "PATID double, TEST_VRFY_DTTM timestamp_ntz, TEST_CD binary, TEST_RSLT binary, TEST_UOFM binary, _file string, _row bigint",
    )
    rows = {r["provenance_id"]: r for r in ahs.ahs_labs(labs).collect()}
    assert len(rows) == 3
    hgb, xyz, k = (rows[p] for p in sorted(rows))
    assert hgb["code"] == "LAB//LOINC//718-7" and float(hgb["value_num"]) == 110.0 and hgb["unit"] == "g/L"
    assert xyz["code"] == "LAB//AHS//XYZ" and xyz["comparator"] == "<" and float(xyz["value_num"]) == 0.1
    assert k["code"] == "LAB//LOINC//2823-3" and k["unit"] == "mmol/L" and k["value_num"] is None


def test_ecg_measurements_join_and_unpivot(spark):
    # Made-up tracing ids and measurements.
    ecg = spark.createDataFrame([(1, "N'abc-1'", T0), (2, "N'def-2'", T0)], "PATID bigint, ecgId string, dateAcquired timestamp_ntz")
    meas = spark.createDataFrame([("abc-1", 60.0, 100.0), ("N'def-2'", None, 110.0)], "ecgId string, heartrate double, qrsdur double")
    rows = sorted((r["subject_id"], r["code"], float(r["value_num"]), r["ecg_id"]) for r in ahs.ahs_ecg_measurements(ecg, meas).collect())
    assert rows == [("1", "ECG//HR", 60.0, "abc-1"), ("1", "ECG//QRS", 100.0, "abc-1"), ("2", "ECG//QRS", 110.0, "def-2")]


def test_sequence_fallback_numbers_within_visit(spark):
    from tidemark.operators.mimic import with_sequence

    rows = spark.createDataFrame(
        [(1, 10, T0, "B"), (1, 10, T0 - dt.timedelta(days=1), "A"), (1, 11, T0, "C"), (2, 10, T0, "D")],
        "subject_id bigint, hadm_id bigint, chartdate timestamp_ntz, icd_code string",
    )
    got = {r["icd_code"]: r["seq_num"] for r in with_sequence(rows, "chartdate").collect()}
    assert got == {"A": 1, "B": 2, "C": 1, "D": 1}
    named = rows.withColumn("diag_seq", F.lit("7"))
    assert {r["seq_num"] for r in with_sequence(named, "chartdate").collect()} == {7}


def test_missing_optional_table_reads_empty(spark, tmp_path):
    from tidemark.sources.tables import read_table

    df = read_table(spark, str(tmp_path / "absent.parquet"), "labevents", missing_ok=True)
    assert df.count() == 0 and "valuenum" in df.columns


def _delivery(spark, tmp_path, name, rows, ddl):
    path = str(tmp_path / name)
    spark.createDataFrame(rows, ddl).coalesce(1).write.parquet(path)
    return path


def test_builds_take_other_names_for_the_sequence_or_none(spark, tmp_path):
    """Made-up codes of two stays, numbered 9 and 4 by a column of another name, or not at all."""
    from tidemark.plans.build import build_events

    day = dt.datetime(2150, 1, 5)
    book = _delivery(spark, tmp_path, "dictionary", [("I10", 10, "Hypertension")], "icd_code string, icd_version int, long_title string")
    stays = _delivery(spark, tmp_path, "admissions", [(1, 10, T0, T0), (1, 11, T0, T0)], "subject_id bigint, hadm_id bigint, admittime timestamp_ntz, dischtime timestamp_ntz")
    rows = [(1, 10, 9, day, "I10", 10), (1, 10, 4, None, "B", 10), (1, 10, 5, day - dt.timedelta(days=1), " ", 10), (1, 11, 2, day, "Z", 10), (1, 11, 3, day, "A", 10), (1, 11, 3, day, "A", 10)]
    types = "subject_id bigint, hadm_id bigint, {} int, chartdate timestamp_ntz, icd_code string, icd_version int"

    def numbers(table, component, name):
        paths = {table: _delivery(spark, tmp_path, f"{table}-{name}", rows, types.format(name)), "icd_dictionary": book, "admissions": stays}
        events = build_events(spark, paths, "mimic", [component])[component]
        return sorted((r.code.split("//")[-1], r.value_num) for r in events.collect())

    listed = [("A", "3"), ("A", "3"), ("I10", "9"), ("Z", "2")]
    for name in ("seq_num", "Sequence_Num", "proc_seq", "procedure_sequence", "seq"):
        assert numbers("procedures_icd", "procedures", name) == listed
    for name in ("sequence_num", "diag_seq", "dx_sequence", "seq"):
        assert numbers("diagnoses_icd", "diagnosis", name) == [*listed[:2], ("B", "4"), *listed[2:]]
    # By chart date, nulls last, then in file order; rows that are dropped leave a gap.
    assert numbers("procedures_icd", "procedures", "other") == [("A", "2"), ("A", "3"), ("I10", "2"), ("Z", "1")]
    assert numbers("diagnoses_icd", "diagnosis", "other") == [("A", "2"), ("A", "3"), ("B", "2"), ("I10", "1"), ("Z", "1")]


def test_death_codes_may_end_in_any_white_space(spark):
    from tidemark.operators.cohorts import ahs_death_table, subject_universe

    codes = ["7\t", " 8 ", "\n10", "11\r\n", "07", "7 8", None]
    dad = spark.createDataFrame([(i, T0, c, "f", i) for i, c in enumerate(codes)], "PATID bigint, DISDATE_DT timestamp_ntz, DISP string, _file string, _row bigint")
    got = {r.PATID: r.death_source for r in ahs_death_table(subject_universe(dad), dad).collect()}
    assert got == {0: "DAD", 1: "DAD", 2: "DAD", 3: "DAD", 4: None, 5: None, 6: None}
