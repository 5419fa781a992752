"""Raw hospital tables, read with a declared schema.

Each table has a declared column list: required columns must exist (the read
fails early, naming them), optional columns are used when present and become
typed nulls otherwise.  Ids and times are cast explicitly; a value that does
not cast becomes null instead of failing the job.

Reads can carry the row's place in its file (``_file``, ``_row``) so jobs whose
semantics depend on input order ("first row per subject", positional ids) get
a deterministic order that does not change with partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.exprs import integer_id
from tidemark.functions.schema import MissingColumnsError

LONG, INT, DOUBLE, STR, TS = "bigint", "int", "double", "string", "timestamp_ntz"

# Columns of the file-order ordinal added by ``with_order=True``.
ORDER_COLUMNS = ("_file", "_row")


def _slots(prefix: str, n: int, suffix: str = "", kind: str = STR):
    return [(f"{prefix}{i}{suffix}", kind, False) for i in range(1, n + 1)]


# Measurements of a tracing in the study file.
ECG_MEASUREMENT_COLUMNS = (
    "heartrate", "rrint", "pdur", "print", "qrsdur", "qtint", "qtcb", "qrsfrontaxis", "tfrontaxis", "atrialrate", "qtcf",
    "pfrontaxis", "stfrontaxis", "sthorizaxis", "thorizaxis", "qrshorizaxis", "i40frontaxis", "t40frontaxis", "qonset", "tonset",
)


def _dad_columns():
    cols = [
        ("PATID", LONG, True),
        ("episode_order", STR, False),
        ("ADMITDATE_DT", TS, True),
        ("DISDATE_DT", TS, False),
        ("ADMITCAT", STR, False),
        ("DISP", STR, False),
    ]
    cols += _slots("DXCODE", 25)
    for i in range(1, 21):
        cols += [(f"PROCCODE{i}", STR, False), (f"PROCSTDT{i}_DT", TS, False)]
    return cols


# name -> [(column, type, required)]
TABLE_COLUMNS: dict[str, list[tuple[str, str, bool]]] = {
    "patients": [
        ("subject_id", LONG, True),
        ("gender", STR, False),
        ("anchor_age", LONG, False),
        ("anchor_year", LONG, False),
        ("dod", TS, False),
    ],
    "admissions": [
        ("subject_id", LONG, True),
        ("hadm_id", LONG, True),
        ("admittime", TS, True),
        ("dischtime", TS, True),
        ("deathtime", TS, False),
        ("admission_type", STR, False),
        ("discharge_location", STR, False),
        ("hospital_expire_flag", INT, False),
    ],
    "edstays": [
        ("subject_id", LONG, True),
        ("hadm_id", LONG, False),
        ("stay_id", LONG, True),
        ("intime", TS, True),
        ("outtime", TS, False),
        ("gender", STR, False),
        ("race", STR, False),
        ("arrival_transport", STR, False),
        ("disposition", STR, False),
    ],
    "diagnoses_icd": [
        ("subject_id", LONG, True),
        ("hadm_id", LONG, True),
        ("seq_num", INT, False),
        ("icd_code", STR, True),
        ("icd_version", INT, True),
    ],
    "labevents": [
        ("labevent_id", LONG, False),
        ("subject_id", LONG, True),
        ("hadm_id", LONG, False),
        ("itemid", LONG, True),
        ("charttime", TS, True),
        ("storetime", TS, False),
        ("value", STR, False),
        ("valuenum", DOUBLE, False),
        ("valueuom", STR, False),
    ],
    "prescriptions": [
        ("subject_id", LONG, True),
        ("hadm_id", LONG, False),
        ("pharmacy_id", LONG, False),
        ("starttime", TS, True),
        ("stoptime", TS, False),
        ("drug", STR, False),
        ("formulary_drug_cd", STR, False),
        ("gsn", STR, False),
        ("ndc", STR, True),
        ("prod_strength", STR, False),
        ("form_rx", STR, False),
        ("dose_val_rx", STR, False),
        ("dose_unit_rx", STR, False),
        ("form_val_disp", STR, False),
        ("form_unit_disp", STR, False),
        ("frequency", STR, False),
        ("doses_per_24_hrs", DOUBLE, False),
        ("route", STR, False),
    ],
    "ecg_records": [
        ("subject_id", LONG, True),
        ("study_id", LONG, True),
        ("file_name", STR, False),
        ("ecg_time", TS, True),
        ("path", STR, False),
        ("ed_stay_id", LONG, False),
        ("ed_hadm_id", LONG, False),
        ("hosp_hadm_id", LONG, False),
        ("age", DOUBLE, False),
        ("gender", STR, False),
        ("strat_fold", INT, False),
        ("ed_diag_ed", STR, False),
        ("hosp_diag_hosp", STR, False),
        ("all_diag_all", STR, False),
    ],
    "icd_dictionary": [
        ("icd_code", STR, True),
        ("icd_version", INT, True),
        ("long_title", STR, True),
    ],
    "procedures_icd": [
        ("subject_id", LONG, True),
        ("hadm_id", LONG, True),
        ("seq_num", INT, False),
        ("chartdate", TS, False),
        ("icd_code", STR, True),
        ("icd_version", INT, True),
    ],
    "ed_diagnosis": [
        ("subject_id", LONG, True),
        ("stay_id", LONG, True),
        ("seq_num", INT, False),
        ("icd_code", STR, True),
        ("icd_version", INT, True),
        ("icd_title", STR, False),
    ],
    "censor_labels": [
        ("patient_id", LONG, True),
        ("censor_time", TS, True),
        ("death_event", STR, True),
    ],
    "lab_dictionary": [
        ("itemid", LONG, True),
        ("label", STR, True),
    ],
    "dad": _dad_columns(),
    "ed_visits": [
        ("PATID", LONG, True),
        ("episode_order", STR, False),
        ("VISIT_DATE_DT", TS, True),
        ("ADMITBYAMB", STR, False),
    ]
    + _slots("DXCODE", 10)
    + _slots("PROCCODE", 10),
    "episodes": [
        ("episode_order", STR, True),
        ("PATID", LONG, False),
        ("start_date", TS, True),
        ("end_date", TS, False),
        ("type", STR, False),
    ],
    "ecg": [
        ("PATID", LONG, True),
        ("ecgId", STR, True),
        ("dateAcquired", TS, True),
        ("episode_order", STR, False),
    ],
    "lab_results": [
        ("PATID", LONG, True),
        ("TEST_VRFY_DTTM", TS, True),
        ("TEST_CD", STR, True),
        ("TEST_NM", STR, False),
        ("TEST_RSLT", STR, True),
        ("TEST_UOFM", STR, False),
    ],
    "dispenses": [
        ("PATID", LONG, True),
        ("DSPN_DATE", TS, True),
        ("SUPP_DRUG_ATC_CODE", STR, True),
        ("DSPN_AMT_QTY", DOUBLE, False),
        ("DSPN_AMT_UNT_MSR_CD", STR, False),
        ("DSPN_DAY_SUPPLY_QTY", DOUBLE, False),
        ("INST", STR, False),
    ],
    "study_ecgs": [
        ("ecgId", STR, True),
        ("PATID", LONG, True),
        ("DOB", TS, False),
        ("Birth_Year", LONG, False),
        ("SEX", STR, False),
        *[(f"fold_{i}", STR, False) for i in range(1, 6)],
        *[(c, DOUBLE, False) for c in ECG_MEASUREMENT_COLUMNS],
    ],
}


# Names under which coded tables deliver the place of a code in its visit, in order
# of preference.  A table with none of them keeps no such column, which tells
# extractors to number the codes themselves.
SEQUENCE_NAMES = {
    "diagnoses_icd": ("seq_num", "sequence_num", "diag_seq", "dx_sequence", "seq"),
    "ed_diagnosis": ("seq_num", "sequence_num", "diag_seq", "dx_sequence", "seq"),
    "procedures_icd": ("seq_num", "sequence_num", "proc_seq", "procedure_sequence", "seq"),
}


def _cast(col: Column, src: T.DataType, target: str, name: str) -> Column:
    if target == TS:
        if isinstance(src, T.TimestampNTZType):
            return col
        if isinstance(src, T.StringType):
            # Text without a zone is local wall time, whatever the session's zone is;
            # text with one is an instant and becomes UTC.
            instant = F.unix_micros(col.try_cast("timestamp"))
            utc = F.lit("1970-01-01").cast(TS) + F.make_dt_interval(secs=(instant / F.lit(1_000_000).cast("decimal(20,0)")).cast("decimal(18,6)"))
            return F.when(col.rlike(r":\d\d(\.\d+)?\s*(Z|UTC|[+-]\d\d:?\d\d)\s*$"), utc).otherwise(col.try_cast(TS))
        return col.try_cast(TS)
    if target in (LONG, INT):
        # Whole doubles such as 8000000003.0 become ids; other values null.
        return integer_id(col, src).try_cast(target)
    if target == DOUBLE and isinstance(src, T.StringType):
        return col.try_cast(DOUBLE)
    return col.try_cast(target)


def conform(df: DataFrame, name: str, columns=None) -> DataFrame:
    """Give ``df`` the declared columns of table ``name``.

    Raises :class:`MissingColumnsError` naming every required column that is
    absent.  Extra columns are dropped, optional ones filled with nulls, but for
    sequence columns (see :data:`SEQUENCE_NAMES`).
    """
    spec = columns if columns is not None else TABLE_COLUMNS[name]
    lower = {c.lower(): c for c in df.columns}
    missing = [c for c, _, req in spec if req and c not in df.columns and c.lower() not in lower]
    if missing:
        raise MissingColumnsError(f"table {name} is missing required column(s): {', '.join(missing)}")
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for c, kind, _ in spec:
        src_name = c if c in types else lower.get(c.lower())
        if c == "seq_num" and name in SEQUENCE_NAMES:
            src_name = next((lower[n] for n in SEQUENCE_NAMES[name] if n in lower), None)
            if src_name is None:
                continue
        if src_name is None:
            out.append(F.lit(None).cast(kind).alias(c))
        else:
            out.append(_cast(F.col(src_name), types[src_name], kind, c).alias(c))
    out += [F.col(c) for c in ORDER_COLUMNS if c in df.columns]
    return df.select(*out)


@dataclass(frozen=True)
class PlainCsv:
    """A CSV table without line breaks in its fields.

    Its uncompressed files are read by many tasks each, where a path alone has every
    file read by one.
    """

    path: str


def read_raw(spark: SparkSession, path: str | PlainCsv, with_order: bool = False) -> DataFrame:
    """Read a Parquet or CSV table as it is, optionally with its file order.

    CSV fields may be quoted and hold line breaks (but see :class:`PlainCsv`); an
    empty field is null and a quoted empty one is an empty text.
    """
    if isinstance(path, PlainCsv):
        df = spark.read.csv(path.path, header=True, escape='"', emptyValue="", nullValue="\0")
        if with_order:
            # Rows come in order within a split, and splits are ordered by where they begin.
            split = F.col("_metadata.file_block_start").cast("decimal(18,0)") * F.lit(Decimal(2**64))
            place = split.cast("decimal(38,0)") + F.monotonically_increasing_id().cast("decimal(20,0)")
            df = df.select("*", F.col("_metadata.file_path").alias("_file"), place.cast("decimal(38,0)").alias("_row"))
        return df
    lower = path.lower()
    if lower.endswith((".csv", ".csv.gz", ".txt")):
        df = spark.read.csv(path, header=True, escape='"', multiLine=True, emptyValue="", nullValue="\0")
        if with_order:
            # A file with line breaks in its fields is read by one task, in order.
            df = df.select("*", F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_row"))
        return df
    df = spark.read.parquet(path)
    if with_order:
        df = df.select(
            "*",
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.row_index").alias("_row"),
        )
    return df


def empty_table(spark: SparkSession, name: str, with_order: bool = False) -> DataFrame:
    """An empty table with the declared columns of ``name``."""
    ddl = ", ".join(f"`{c}` {kind}" for c, kind, _ in TABLE_COLUMNS[name])
    if with_order:
        ddl += ", _file string, _row bigint"
    return spark.createDataFrame([], ddl)


def read_table(spark: SparkSession, path: str, name: str, with_order: bool = False, missing_ok: bool = False) -> DataFrame:
    """Read raw table ``name`` from ``path`` with its declared schema.

    With ``missing_ok`` an absent path reads as an empty table instead of
    failing (for optional inputs of a build).
    """
    if missing_ok:
        from tidemark.sources.fs import exists

        if not exists(spark, path):
            return empty_table(spark, name, with_order)
    return conform(read_raw(spark, path, with_order), name)


def table_path(tables_dir: str | dict[str, str | PlainCsv], name: str) -> str | PlainCsv:
    """Location of table ``name``: its own path if ``tables_dir`` maps names to
    paths, else ``name.parquet`` in that folder."""
    if isinstance(tables_dir, dict):
        return tables_dir[name]
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str | dict[str, str], name: str, with_order: bool = False) -> DataFrame:
    """Read declared table ``name`` from a folder or from its own path."""
    return read_table(spark, table_path(tables_dir, name), name, with_order)


def order_key() -> list[Column]:
    """Sort keys that put rows back in file order."""
    return [F.col("_file").asc(), F.col("_row").asc()]


def order_struct() -> Column:
    """The file-order ordinal as one comparable value."""
    return F.struct(F.col("_file"), F.col("_row"))
