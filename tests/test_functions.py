"""Column expressions on small hand-built rows, odd values included."""

# Every patient, stay, code and time in this file is made up for the tests.

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import exprs


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def apply(spark, values, fn, kind="string"):
    df = one_column(spark, values, kind)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_integer_text_from_text(spark):
    got = apply(spark, ["1343.0", "0071", " 7 ", "P001", "", "nan", None, "12.5"], exprs.integer_text)
    assert got == ["1343", "71", "7", "P001", None, None, None, "12.5"]


def test_integer_text_from_doubles(spark):
    got = apply(spark, [8000009754.0, 3.0, None, float("nan")], lambda c: exprs.integer_text(c, T.DoubleType()), "double")
    assert got == ["8000009754", "3", None, None]


def test_first_number_anywhere(spark):
    got = apply(spark, ["pH 7.4", "1e3", "<abc", ">60 (note)", "-2.50", None, "___"], exprs.first_number)
    assert got == [7.4, 1.0, None, 60.0, -2.5, None, None]


def test_leading_comparator(spark):
    got = apply(spark, ["  <=5", ">60 (note)", "<0.10", "5<", None, ">= 3"], exprs.leading_comparator)
    assert got == ["<=", ">", "<", None, None, ">="]


def test_strict_result(spark):
    df = one_column(spark, [">60 (note)", "12.5", "pH 7.4", "<abc", " <0.10", None])
    cmp_, value = exprs.strict_result(F.col("v"))
    got = [tuple(r) for r in df.select(cmp_, value).collect()]
    assert got == [(">", 60.0), (None, 12.5), (None, None), (None, None), ("<", 0.1), (None, None)]


def test_normalize_ndc(spark):
    got = apply(spark, ["5.107901e+10", "00074", "0", " 123 ", "nan", "None", "", None, "ABC-1"], exprs.normalize_ndc)
    assert got == ["51079010000", "74", "0", "123", None, None, None, None, "ABC-1"]


def test_ids_of_digits_only_take_the_cheap_way(spark):
    values = ["0071", "123456789012345678", "12\n", "12\u2028", "9999999999999999999", "12.0", "1e3", "12.5", "", None]
    assert apply(spark, values, exprs.plain_integer) == [71, 123456789012345678] + [None] * 8
    assert apply(spark, values, exprs.integer_id) == [71, 123456789012345678, 12, None, None, 12, 1000, None, None, None]


def test_ndc11(spark):
    got = apply(spark, ["74098601", "0", "5.107901e+10", "123456789012345", "ABC"], exprs.ndc11)
    assert got == ["00074-0986-01", "00000-0000-00", "51079-0100-00", "12345-6789-01", "00000-0000-00"]


def test_unwrap_id(spark):
    # Made-up tracing ids in their wrapped and half-wrapped spellings.
    got = apply(spark, ["N'abc-1'", " X' ", "N'def", "ghi'", "  plain  ", None], exprs.unwrap_id)
    assert got == ["abc-1", "X'", "def", "ghi", "plain", None]


def test_clean_description(spark):
    got = apply(spark, ["  Foo |  bar ", "UNKNOWN", "Not Found", "", None, "a\tb", "<NA>"], exprs.clean_description)
    assert got == ["Foo; bar", None, None, None, None, "a b", "<NA>"]


def test_sex_code(spark):
    got = apply(spark, [" m", "Male", "F", "female", "U", None], exprs.sex_code)
    assert got == ["GENDER//M", "GENDER//M", "GENDER//F", "GENDER//F", "GENDER//O", "GENDER//O"]


def test_floor_days(spark):
    t0 = dt.datetime(2020, 1, 1)
    rows = [(t0, t0 + dt.timedelta(days=30, hours=23)), (t0, t0 - dt.timedelta(hours=1)), (t0, t0 + dt.timedelta(days=31))]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(exprs.floor_days(F.col("b"), F.col("a"))).collect()]
    assert got == [30, -1, 31]


def test_minus_years_leap_day(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 2, 29, 10, 0),)], "t timestamp_ntz")
    assert df.select(exprs.minus_years(F.col("t"), 5)).first()[0] == dt.datetime(2015, 2, 28, 10, 0)


def test_normalize_events_schema(spark):
    from tidemark.functions.schema import EVENT_COLUMNS, MissingColumnsError, normalize_events

    ints = spark.createDataFrame([("1", dt.datetime(2150, 1, 1), "lab", "X", 1, "e")], "subject_id string, time timestamp_ntz, event_type string, code string, value_num int, extra string")
    dbl = spark.createDataFrame([("1", None, "lab", "X", 2.5), ("1", None, "lab", "X", None), ("1", None, "lab", "X", float("nan"))],
                                "subject_id string, time timestamp_ntz, event_type string, code string, value_num double")
    txt = spark.createDataFrame([("1", "2150-01-01 00:00:00", "lab", "X", "3.5")], "subject_id string, time string, event_type string, code string, value_num string")
    a = normalize_events(ints)
    assert a.columns == list(EVENT_COLUMNS) + ["extra"]
    assert a.first()["value_num"] == "1" and a.first()["unit"] is None
    assert [r["value_num"] for r in normalize_events(dbl).collect()] == ["2.5", None, None]
    b = normalize_events(txt).first()
    assert b["value_num"] == "3.5" and b["time"] == dt.datetime(2150, 1, 1)
    assert dict(normalize_events(txt).dtypes)["time"] == "timestamp_ntz"
    with pytest.raises(MissingColumnsError):
        normalize_events(spark.createDataFrame([("1",)], "subject_id string"))
