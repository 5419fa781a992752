"""Column expressions shared by the extractors and cohort jobs.

Everything here returns a :class:`pyspark.sql.Column`, so the work stays inside
Spark's generated code: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text values the raw tables use to mean "missing".
NULL_TOKENS = ("", "nan", "NaN", "None", "<NA>")

# A plain decimal or scientific number, with no trailing letters (so ``1d``,
# ``nan`` and ``Infinity`` are not numbers).
NUMBER_PATTERN = r"^[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?$"

# Ids and codes as most tables deliver them: digits only, short enough for a bigint.
PLAIN_DIGITS = r"^\d{1,18}\z"

# White space removed from both ends of text (tabs and newlines too).
WHITESPACE = " \t\n\r\x0b\x0c"


def strip(col: Column) -> Column:
    """Trim all white space (tabs and newlines too, unlike ``trim``)."""
    return F.btrim(col, F.lit(WHITESPACE))


def clean_text(col: Column) -> Column:
    """Trimmed text, null when blank or a missing-value token."""
    s = strip(col.cast("string"))
    return F.when(~s.isin(*NULL_TOKENS), s)


def blank_to_null(col: Column) -> Column:
    """Trimmed text, null when blank."""
    s = strip(col.cast("string"))
    return F.when(s != "", s)


def nan_to_null(col: Column) -> Column:
    """Doubles with NaN treated as missing."""
    return F.when(~F.isnan(col), col)


def plain_integer(text: Column) -> Column:
    """Bigint from text of digits only, else null: much cheaper than reading any number."""
    return F.when(text.rlike(PLAIN_DIGITS), text.cast("bigint"))


def parse_number(col: Column) -> Column:
    """Double from text that is a plain number, else null."""
    s = strip(col.cast("string"))
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def integer_text(col: Column, dtype: T.DataType | None = None) -> Column:
    """Canonical id text: ``1343.0`` and ``0071`` become ``1343`` and ``71``.

    Integers print as they are; whole doubles and whole numeric text print
    without a fraction; other text is kept trimmed; blanks and missing-value
    tokens become null.
    """
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return col.cast("string")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        d = F.when(~F.isnan(col), col)
        return F.when(d == F.floor(d), d.cast("decimal(38,0)").cast("string")).otherwise(d.cast("string"))
    s = clean_text(col)
    return F.coalesce(_whole_digits(s), s)


def _whole_digits(text: Column) -> Column:
    """Digits of text that is a whole number (``0071`` and ``71.0`` give ``71``),
    else null.  Works on the text, so no number is too long for it."""
    whole = r"^([-+]?)0*(\d+?)(\.0*)?$"
    sign = F.when(F.regexp_extract(text, whole, 1) == "-", F.lit("-")).otherwise(F.lit(""))
    digits = F.regexp_extract(text, whole, 2)
    return F.when(text.rlike(whole), F.when(digits == "0", digits).otherwise(F.concat(sign, digits)))


def integer_id(col: Column, dtype: T.DataType | None = None) -> Column:
    """Canonical id as a bigint; null when it is not a whole number."""
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return col.cast("bigint")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        d = F.when(~F.isnan(col), col)
        return F.when(d == F.floor(d), d.cast("decimal(38,0)").cast("bigint"))
    dec = clean_text(col).try_cast("decimal(38,10)")
    whole = F.when(dec == F.floor(dec), dec.cast("decimal(38,0)").try_cast("bigint"))
    return F.coalesce(plain_integer(col.cast("string")), whole)


def number_text(col: Column) -> Column:
    """A double as event value text (null for null or NaN)."""
    return nan_to_null(col.cast("double")).cast("string")


def concat_code(*parts) -> Column:
    """Join code parts with ``//``; a null part leaves its slot empty."""
    cols = [p if isinstance(p, Column) else F.lit(p) for p in parts]
    return F.concat_ws("//", *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])


def first_number(col: Column) -> Column:
    """The first number anywhere in text: sign, digits, optional fraction, no exponent."""
    hit = F.regexp_extract(col, r"([-+]?\d+(\.\d+)?)", 1)
    return F.nullif(hit, F.lit("")).try_cast("double")


def leading_comparator(col: Column) -> Column:
    """A leading ``<=``, ``>=``, ``<`` or ``>`` after white space, else null."""
    return F.nullif(F.regexp_extract(col, r"^\s*(<=|>=|<|>)", 1), F.lit(""))


def strict_result(col: Column):
    """Comparator and value of a lab result that starts with a number.

    ``>60 (note)`` gives ``('>', 60.0)``; ``12.5`` gives ``(null, 12.5)``; text
    that neither starts with a number nor is one gives two nulls.
    """
    s = strip(col.cast("string"))
    m = r"^(<=|>=|<|>)?\s*([-+]?(\d+\.?\d*|\.\d+))"
    num = F.nullif(F.regexp_extract(s, m, 2), F.lit(""))
    cmp_ = F.nullif(F.regexp_extract(s, m, 1), F.lit(""))
    whole = parse_number(s)
    value = F.coalesce(num.try_cast("double"), whole)
    return F.when(num.isNotNull(), cmp_), value


def normalize_ndc(col: Column) -> Column:
    """Drug product code: numeric or scientific text becomes integer text.

    ``5.107901e+10`` gives ``51079010000``, ``00074`` gives ``74``, ``12.5``
    gives ``12`` and ``0`` stays ``0``; other text is kept trimmed; blanks and
    missing tokens are null.
    """
    s = clean_text(col)
    dec = F.when(s.rlike(NUMBER_PATTERN), s.try_cast("decimal(38,10)"))
    toward_zero = F.when(dec < 0, F.ceil(dec)).otherwise(F.floor(dec))
    plain = plain_integer(col.cast("string")).cast("string")
    return F.coalesce(plain, _whole_digits(s), toward_zero.cast("decimal(38,0)").cast("string"), s)


def ndc11(col: Column) -> Column:
    """Product code in 11-digit 5-4-2 form, after :func:`normalize_ndc`."""
    digits = F.regexp_replace(F.coalesce(normalize_ndc(col), F.lit("")), r"[^0-9]", "")
    eleven = F.when(F.length(digits) > 11, F.substring(digits, 1, 11)).otherwise(F.lpad(digits, 11, "0"))
    return F.concat_ws("-", F.substring(eleven, 1, 5), F.substring(eleven, 6, 4), F.substring(eleven, 10, 2))


def unwrap_id(col: Column) -> Column:
    """Tracing id without its ``N'...'`` wrapper.

    If the text contains ``N'`` then non-quote characters then ``'``, the
    inner text is used; otherwise a leading ``N'`` and then a trailing quote
    are removed and the rest is trimmed.
    """
    s = col.cast("string")
    inner = F.nullif(F.regexp_extract(s, r"N'([^']+)'", 1), F.lit(""))
    rest = strip(F.regexp_replace(F.regexp_replace(s, r"^N'", ""), r"'$", ""))
    return F.coalesce(inner, rest)


def audit_text(*parts) -> Column:
    """Join ``key=value`` parts with `` | ``, skipping parts whose value is null.

    Each part is ``(key, value_column)``; all parts missing gives ``''``.
    """
    pieces = [F.concat(F.lit(f"{k}="), v) for k, v in parts]
    return F.concat_ws(" | ", *pieces)


def clean_description(col: Column, *missing: str) -> Column:
    """Dictionary title for display: white space collapsed, `` | `` made ``; ``.

    Blank text and ``unknown``, ``not found``, ``nan`` and ``none`` in any case
    give null, and so do the lower-case words in ``missing``.
    """
    s = strip(F.regexp_replace(col, r"\s+", " "))
    bad = F.lower(s).isin("", "unknown", "not found", "nan", "none", *missing)
    return F.when(~bad, F.replace(s, F.lit(" | "), F.lit("; ")))


def sex_code(col: Column) -> Column:
    """``GENDER//M``, ``GENDER//F`` or ``GENDER//O`` from free-text sex."""
    g = F.upper(strip(col))
    return (
        F.when(g.isin("M", "MALE"), F.lit("GENDER//M"))
        .when(g.isin("F", "FEMALE"), F.lit("GENDER//F"))
        .otherwise(F.lit("GENDER//O"))
    )


def lookup(mapping: dict, key: Column, default: str | None = None) -> Column:
    """Value of ``key`` in a literal map, else ``default``."""
    items = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    found = F.try_element_at(F.create_map(*items), key)
    return F.coalesce(found, F.lit(default)) if default is not None else found


def floor_days(later: Column, earlier: Column) -> Column:
    """Whole days from ``earlier`` to ``later``, rounded down (negative too)."""
    micros = F.timestamp_diff("MICROSECOND", earlier, later)
    return F.floor(micros / F.lit(86_400_000_000))


def fractional_days(later: Column, earlier: Column) -> Column:
    """Days from ``earlier`` to ``later`` as a double."""
    micros = F.timestamp_diff("MICROSECOND", earlier, later)
    return micros.cast("double") / F.lit(86_400_000_000.0)


def minus_days(ts: Column, days: int) -> Column:
    """``ts`` moved back by a fixed number of days, time of day kept."""
    return ts - F.make_dt_interval(F.lit(days))


def minus_years(ts: Column, years: int) -> Column:
    """``ts`` moved back by calendar years; 29 February becomes 28 February."""
    return ts - F.make_ym_interval(F.lit(years), F.lit(0))
