"""Property tests: column expressions agree with a direct Python reading of
the same rules on generated text."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.functions import exprs

ALPHABET = "0123456789.-+<>= eEpHaN\t_x(),"


def first_number(text):
    if text is None:
        return None
    m = re.search(r"[-+]?\d+(\.\d+)?", text)
    return float(m.group(0)) if m else None


def comparator(text):
    if text is None:
        return None
    m = re.match(r"\s*(<=|>=|<|>)", text)
    return m.group(1) if m else None


def integer_text(text):
    if text is None:
        return None
    s = text.strip(" \t\n\r\x0b\x0c")
    if s in ("", "nan", "NaN", "None", "<NA>"):
        return None
    # Numbers with an exponent or without a digit before the point stay as they are.
    if whole := re.fullmatch(r"([-+]?\d+)(\.0*)?", s):
        return str(int(whole[1]))
    return s


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12)), min_size=50, max_size=120))
def test_parsers_agree_with_direct_reading(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(
        "v",
        exprs.first_number(F.col("v")).alias("num"),
        exprs.leading_comparator(F.col("v")).alias("cmp"),
        exprs.integer_text(F.col("v")).alias("ids"),
    ).collect()
    for r in rows:
        assert r["num"] == first_number(r["v"]), r["v"]
        assert r["cmp"] == comparator(r["v"]), r["v"]
        assert r["ids"] == integer_text(r["v"]), r["v"]
