"""Extractors for MIMIC-shaped hospital tables.

Each function takes conformed raw tables (see :mod:`tidemark.sources.tables`)
and returns event rows with the fourteen event columns.  All of them are
narrow transformations of one scan, except diagnoses (a join to admissions
and a code-description lookup) and the positional ids (a distributed sort).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.exprs import (
    audit_text,
    clean_description,
    clean_text,
    concat_code,
    first_number,
    leading_comparator,
    nan_to_null,
    normalize_ndc,
    number_text,
    parse_number,
    sex_code,
    strip,
)
from tidemark.functions.schema import is_valid_event
from tidemark.operators.codes import longest_prefix
from tidemark.operators.events import event_struct, explode_events, finish, single_event
from tidemark.operators.ordering import file_position, first_per_key
from tidemark.sources.tables import order_key, order_struct

ADMISSIONS_TABLE = "hosp.admissions"
EDSTAYS_TABLE = "ed.edstays"
DIAGNOSES_TABLE = "hosp.diagnoses_icd"
ED_DIAGNOSES_TABLE = "ed.diagnosis"
PROCEDURES_TABLE = "hosp.procedures_icd"
LABS_TABLE = "hosp.labevents"
PRESCRIPTIONS_TABLE = "hosp.prescriptions"
ECG_TABLE = "ECG_RECORDS"


def _sid(col="subject_id"):
    return F.col(col).cast("string")


# Sequence-number columns recognised in coded tables, in order of preference.
SEQUENCE_COLUMNS = ("seq_num", "sequence_num", "diag_seq", "proc_seq", "dx_sequence", "procedure_sequence", "seq")


def with_sequence(df: DataFrame, time_col: str | None = None) -> DataFrame:
    """``df`` with ``seq_num``: the first sequence column present, else rows
    numbered from 1 by time within subject and visit (admission, else stay,
    else time).  Ties are numbered in file order if ``df`` carries it, else by code.
    Visits are small groups, so the numbering window is bounded.
    """
    for name in SEQUENCE_COLUMNS:
        if name in df.columns:
            return df.withColumn("seq_num", F.col(name).try_cast("int"))
    visit = [c for c in ("hadm_id", "stay_id") if c in df.columns] or [time_col]
    timed = [F.col(time_col).asc_nulls_last()] if time_col else []
    ties = order_key() if "_row" in df.columns else [F.col("icd_code")]
    w = Window.partitionBy("subject_id", F.coalesce(*[F.col(c).cast("string") for c in visit])).orderBy(*timed, *ties)
    return df.withColumn("seq_num", F.row_number().over(w))


def mimic_admissions(admissions: DataFrame, with_class: bool = False) -> DataFrame:
    """Two events per admission row: start at ``admittime``, end at ``dischtime``.

    No row is dropped, not even one with a null time, so start and end events
    always pair up.  A null admission type or discharge location leaves the
    code suffix empty.  ``with_class`` adds ``encounter_class`` from the same
    source row.
    """
    extra_start = {"encounter_class": F.col("admission_type")} if with_class else {}
    extra_end = {"encounter_class": F.col("discharge_location")} if with_class else {}
    start = event_struct(
        subject_id=_sid(),
        time=F.col("admittime"),
        event_type="encounter.start",
        code=concat_code("ADMIT", "HOSP", F.col("admission_type")),
        code_system="EVENT",
        source_table=ADMISSIONS_TABLE,
        **extra_start,
    )
    end = event_struct(
        subject_id=_sid(),
        time=F.col("dischtime"),
        event_type="encounter.end",
        code=concat_code("DISCHARGE", "HOSP", F.col("discharge_location")),
        code_system="EVENT",
        source_table=ADMISSIONS_TABLE,
        **extra_end,
    )
    return finish(explode_events(admissions, start, end))


def mimic_ed_stays(edstays: DataFrame) -> DataFrame:
    """Entry and exit event per emergency stay; each is dropped on its own
    when its time or subject is null."""
    common = dict(subject_id=_sid(), code_system="EVENT", source_table=EDSTAYS_TABLE)
    entry = event_struct(
        time=F.col("intime"), event_type="ed.entry", code=concat_code("ADMIT", "ED", F.col("arrival_transport")), **common
    )
    exit_ = event_struct(
        time=F.col("outtime"), event_type="ed.exit", code=concat_code("DISCHARGE", "ED", F.col("disposition")), **common
    )
    out = explode_events(edstays, entry, exit_)
    return finish(out.filter(F.col("subject_id").isNotNull() & F.col("time").isNotNull()))


def _duration_text(start, end):
    minutes = F.floor(F.timestamp_diff("MICROSECOND", start, end) / F.lit(60_000_000))
    hours = F.floor(minutes / 60)
    return F.concat(hours.cast("bigint").cast("string"), F.lit("h"), F.pmod(minutes, F.lit(60)).cast("bigint").cast("string"), F.lit("m"))


def ed_stay_details(edstays: DataFrame) -> DataFrame:
    """Emergency stay events with stay details and a readable summary.

    Stays need a subject, entry and exit time.  Both events carry the stay id
    as encounter, the admission id, transport, disposition, gender and race,
    and a summary such as ``stay_id=1 | transport=WALK IN | duration=4h13m``.
    ``provenance_id`` numbers entry events in file order, then exit events.
    Needs the file-order columns.
    """
    kept = edstays.filter(F.col("subject_id").isNotNull() & F.col("intime").isNotNull() & F.col("outtime").isNotNull())
    kept = file_position(kept, "_pos")
    n = kept.count()
    text = audit_text(
        ("stay_id", F.col("stay_id").cast("string")),
        ("transport", F.col("arrival_transport")),
        ("disposition", F.col("disposition")),
        ("duration", _duration_text(F.col("intime"), F.col("outtime"))),
    )
    extras = dict(
        hadm_id=F.col("hadm_id").cast("string"),
        arrival_transport=F.col("arrival_transport"),
        disposition=F.col("disposition"),
        gender=F.col("gender"),
        race=F.col("race"),
    )
    common = dict(subject_id=_sid(), code_system="EVENT", source_table=EDSTAYS_TABLE, value_text=text,
                  encounter_id=F.col("stay_id").cast("string"))
    entry = event_struct(
        time=F.col("intime"), event_type="ed.entry", code=concat_code("ADMIT", "ED", F.col("arrival_transport")),
        provenance_id=F.col("_pos"), **common, **extras,
    )
    exit_ = event_struct(
        time=F.col("outtime"), event_type="ed.exit", code=concat_code("DISCHARGE", "ED", F.col("disposition")),
        provenance_id=F.col("_pos") + F.lit(n), **common, **extras,
    )
    return finish(explode_events(kept, entry, exit_))


def admission_times(admissions: DataFrame) -> DataFrame:
    """``hadm_id`` with the times of its first admissions row in file order."""
    return first_per_key(
        admissions.filter(F.col("hadm_id").isNotNull()),
        "hadm_id",
        order_struct(),
        ["subject_id", "admittime", "dischtime"],
    )


def stay_times(edstays: DataFrame) -> DataFrame:
    """``stay_id`` with the times of its first edstays row in file order."""
    return first_per_key(
        edstays.filter(F.col("stay_id").isNotNull()), "stay_id", order_struct(), ["subject_id", "intime", "outtime"]
    )


def diagnosis_descriptions(codes: DataFrame, codebook: DataFrame, kind: str = "diagnosis") -> DataFrame:
    """``(icd_version, code, description)`` for distinct diagnosis codes,
    looked up by longest prefix in the codebook of the same version."""
    keyed = codes.select("code", F.concat(F.lit(f"{kind}_"), F.col("icd_version").cast("string")).alias("vocabulary"))
    found = longest_prefix(keyed, codebook)
    return found.select(
        F.substring_index(F.col("vocabulary"), "_", -1).cast("int").alias("icd_version"),
        "code",
        clean_description(F.col("description")).alias("description"),
    )


def mimic_hosp_diagnoses(diagnoses: DataFrame, admissions: DataFrame, codebook: DataFrame) -> DataFrame:
    """Coded hospital diagnoses, dated at the admission's ``admittime``.

    Rows need a non-blank code, a subject and an admission with a time.  The
    description is the longest-prefix title in the same ICD version's
    codebook.  ``value_num`` is the sequence number, see :func:`with_sequence`.
    """
    diagnoses = with_sequence(diagnoses.filter(F.col("subject_id").isNotNull()))
    times = admission_times(admissions).filter(F.col("admittime").isNotNull()).select("hadm_id", "admittime")
    dx = diagnoses.select(
        "subject_id", "hadm_id", "seq_num", "icd_version", strip(F.col("icd_code")).alias("code")
    ).filter(F.col("code") != "")
    # Distinct codes come from the diagnoses alone (bounded by the coding
    # system); they are described once and joined back.
    desc = diagnosis_descriptions(dx.select("code", "icd_version"), codebook)
    dx = dx.join(times, "hadm_id", "inner").join(desc, ["icd_version", "code"], "left")
    return finish(
        single_event(
            dx,
            subject_id=_sid(),
            time=F.col("admittime"),
            event_type="diagnosis",
            code=F.concat(F.lit("DIAGNOSIS//ICD//"), F.col("icd_version").cast("string"), F.lit("//"), F.col("code")),
            value_num=F.col("seq_num").cast("string"),
            value_text=F.col("description"),
            source_table=DIAGNOSES_TABLE,
        )
    )


def mimic_ed_diagnoses(ed_diagnoses: DataFrame, edstays: DataFrame, codebook: DataFrame) -> DataFrame:
    """Emergency diagnoses, timed at the stay's ``intime``.

    ``ed_diagnoses`` has ``stay_id, seq_num, icd_code, icd_version`` and
    optionally ``subject_id`` and ``icd_title``; the subject falls back to the
    stay's.  Text priority: ``icd_title``, then the codebook description.
    """
    stays = stay_times(edstays).select("stay_id", F.col("subject_id").alias("_stay_subject"), "intime")
    if not any(c in ed_diagnoses.columns for c in SEQUENCE_COLUMNS):
        timed = ed_diagnoses.join(stays.select("stay_id", F.col("intime").alias("_t")), "stay_id", "left")
        ed_diagnoses = with_sequence(timed, "_t").drop("_t")
    else:
        ed_diagnoses = with_sequence(ed_diagnoses, "stay_id")
    cols = set(ed_diagnoses.columns)
    dx = ed_diagnoses.select(
        F.col("stay_id").cast("bigint").alias("stay_id"),
        (F.col("subject_id").cast("bigint") if "subject_id" in cols else F.lit(None).cast("bigint")).alias("_subject"),
        F.col("seq_num").cast("int").alias("seq_num"),
        F.col("icd_version").cast("int").alias("icd_version"),
        strip(F.col("icd_code")).alias("code"),
        (clean_text(F.col("icd_title")) if "icd_title" in cols else F.lit(None).cast("string")).alias("_title"),
    ).filter(F.col("code") != "")
    dx = dx.join(stays, "stay_id", "left")
    desc = diagnosis_descriptions(dx.select("code", "icd_version"), codebook)
    dx = dx.join(desc, ["icd_version", "code"], "left")
    out = single_event(
        dx,
        subject_id=F.coalesce(F.col("_subject"), F.col("_stay_subject")).cast("string"),
        time=F.col("intime"),
        event_type="diagnosis",
        code=F.concat(F.lit("DIAGNOSIS//ICD//"), F.col("icd_version").cast("string"), F.lit("//"), F.col("code")),
        value_num=F.col("seq_num").cast("string"),
        value_text=F.coalesce(clean_description(F.col("_title")), F.col("description")),
        source_table=ED_DIAGNOSES_TABLE,
    )
    return finish(out.filter(is_valid_event(F.col("subject_id"), F.col("time"), F.col("code"))))


def mimic_procedures(procedures: DataFrame, codebook: DataFrame) -> DataFrame:
    """Coded procedures at their chart date; ``value_num`` is the sequence number,
    see :func:`with_sequence`.

    ``procedures`` has ``subject_id, hadm_id, chartdate, icd_code, icd_version`` and
    perhaps a sequence column; descriptions come from the ``procedure_N`` vocabularies.
    """
    px = with_sequence(procedures.filter(F.col("subject_id").isNotNull()), "chartdate").select(
        F.col("subject_id").cast("bigint").alias("subject_id"),
        F.col("seq_num").cast("int").alias("seq_num"),
        F.col("chartdate").cast("timestamp_ntz").alias("chartdate"),
        F.col("icd_version").cast("int").alias("icd_version"),
        strip(F.col("icd_code")).alias("code"),
    ).filter(F.col("code") != "")
    desc = diagnosis_descriptions(px.select("code", "icd_version"), codebook, kind="procedure")
    px = px.join(desc, ["icd_version", "code"], "left")
    out = single_event(
        px,
        subject_id=_sid(),
        time=F.col("chartdate"),
        event_type="procedures",
        code=F.concat(F.lit("PROCEDURE//ICD//"), F.col("icd_version").cast("string"), F.lit("//"), F.col("code")),
        value_num=F.col("seq_num").cast("string"),
        value_text=F.col("description"),
        source_table=PROCEDURES_TABLE,
    )
    return finish(out.filter(is_valid_event(F.col("subject_id"), F.col("time"), F.col("code"))))


def mimic_labs(labevents: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Lab results with numeric value, comparator and unit.

    With ``labels`` (``itemid, label``) the text of a labelled test becomes
    ``label=... | raw=...``.

    The value is ``valuenum``, else the first number in the result text; the
    comparator is a leading ``<``, ``<=``, ``>`` or ``>=``.
    """
    rows = labevents.filter(
        F.col("subject_id").isNotNull() & F.col("charttime").isNotNull() & F.col("itemid").isNotNull()
    )
    text = shown = clean_text(F.col("value"))
    value = F.coalesce(nan_to_null(F.col("valuenum")), first_number(text))
    if labels is not None:
        named = labels.groupBy(F.col("itemid").cast("bigint").alias("itemid")).agg(F.min(clean_text(F.col("label"))).alias("_label"))
        rows = rows.join(named, "itemid", "left")
        shown = F.when(F.col("_label").isNotNull(), audit_text(("label", F.col("_label")), ("raw", text))).otherwise(text)
    return finish(
        single_event(
            rows,
            subject_id=_sid(),
            time=F.col("charttime"),
            event_type="lab",
            code=F.concat(F.lit("LAB//MIMIC//"), F.col("itemid").cast("string")),
            code_system="MIMIC_LAB_ITEMID",
            value_num=value.cast("string"),
            value_text=shown,
            unit=clean_text(F.col("valueuom")),
            comparator=leading_comparator(F.col("value")),
            source_table=LABS_TABLE,
            provenance_id=F.col("labevent_id").cast("string"),
            encounter_id=F.col("hadm_id").cast("string"),
        )
    )


def _pair(a, b):
    """``a b`` trimmed, from two cleaned texts; null if both are missing."""
    joined = strip(F.concat_ws(" ", F.coalesce(a, F.lit("")), F.coalesce(b, F.lit(""))))
    return F.when(joined != "", joined)


def medication_text():
    """The readable summary of a prescription row."""
    c = {name: clean_text(F.col(name)) for name in (
        "dose_val_rx", "dose_unit_rx", "form_val_disp", "form_unit_disp", "prod_strength",
        "frequency", "route", "drug", "formulary_drug_cd", "gsn",
    )}
    return audit_text(
        ("dose", _pair(c["dose_val_rx"], c["dose_unit_rx"])),
        ("form", _pair(c["form_val_disp"], c["form_unit_disp"])),
        ("strength", c["prod_strength"]),
        ("freq", c["frequency"]),
        ("doses_per_24hrs", number_text(F.col("doses_per_24_hrs"))),
        ("route", c["route"]),
        ("drug", c["drug"]),
        ("formulary", c["formulary_drug_cd"]),
        ("gsn", c["gsn"]),
    )


def mimic_medications(prescriptions: DataFrame) -> DataFrame:
    """Medication orders coded by normalized drug product code (NDC).

    The value is the dose times doses per day when both are numbers, else the
    dose.  Rows need a subject, a start time and a usable product code.
    """
    ndc = normalize_ndc(F.col("ndc"))
    rows = prescriptions.filter(F.col("subject_id").isNotNull() & F.col("starttime").isNotNull() & ndc.isNotNull())
    dose = parse_number(F.col("dose_val_rx"))
    per_day = nan_to_null(F.col("doses_per_24_hrs"))
    value = F.when(dose.isNotNull() & per_day.isNotNull(), dose * per_day).otherwise(dose)
    return finish(
        single_event(
            rows,
            subject_id=_sid(),
            time=F.col("starttime"),
            event_type="medication.order",
            code=F.concat(F.lit("MEDICINE//NDC//"), ndc),
            code_system="NDC",
            value_num=value.cast("string"),
            value_text=medication_text(),
            unit=strip(F.col("dose_unit_rx")),
            source_table=PRESCRIPTIONS_TABLE,
            provenance_id=F.col("pharmacy_id").cast("string"),
            encounter_id=F.col("hadm_id").cast("string"),
        )
    )


def mimic_ecgs(records: DataFrame) -> DataFrame:
    """Waveform events pointing to their files; ``provenance_id`` is the
    row's 1-based position among kept rows in file order."""
    kept = file_position(records.filter(F.col("subject_id").isNotNull() & F.col("ecg_time").isNotNull()), "_pos")
    return finish(
        single_event(
            kept,
            subject_id=_sid(),
            time=F.col("ecg_time"),
            event_type="ECG",
            code="ECG//WAVEFORM",
            code_system="MIMIC_ECG",
            value_text=F.col("path"),
            source_table=ECG_TABLE,
            provenance_id=F.col("_pos").cast("string"),
        )
    )


def mimic_demographics(patients: DataFrame) -> DataFrame:
    """Estimated birth (1 January of anchor year minus age, after 1900) and a
    timeless sex event, from the first row per subject in file order."""
    first = first_per_key(patients.filter(F.col("subject_id").isNotNull()), "subject_id", order_struct(),
                          ["gender", "anchor_age", "anchor_year"])
    year = F.col("anchor_year") - F.col("anchor_age")
    birth = F.when(
        year.isNotNull() & (year > 1900),
        event_struct(
            subject_id=_sid(),
            time=F.try_make_timestamp_ntz(year.cast("int"), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0)),
            event_type="demographics.birth",
            code="MEDS_BIRTH",
            code_system="MEDS",
            value_text="source=anchor_year-anchor_age | estimated",
            source_table="patients",
            provenance_id=_sid(),
        ),
    )
    sex = event_struct(
        subject_id=_sid(),
        time=None,
        event_type="demographics.sex",
        code=sex_code(F.col("gender")),
        code_system="GENDER",
        value_text=F.concat(F.lit("gender="), strip(F.col("gender"))),
        source_table="patients",
        provenance_id=_sid(),
    )
    out = first.select(F.inline(F.filter(F.array(birth, sex), lambda e: e.isNotNull())))
    return finish(out)


def mimic_censor(censor: DataFrame) -> DataFrame:
    """One death or censoring event per label row.

    ``death_event`` counts as a death only when its trimmed, lower-cased text
    is ``true``.  Only rows with a null time are dropped.
    """
    is_death = F.lower(strip(F.col("death_event").cast("string"))) == "true"
    sid = F.col("patient_id").cast("string")
    rows = censor.filter(F.col("censor_time").isNotNull())
    return finish(
        single_event(
            rows,
            subject_id=sid,
            time=F.col("censor_time").cast("timestamp_ntz"),
            event_type="demographics.death",
            code=F.when(is_death, F.lit("MEDS_DEATH")).otherwise(F.lit("MEDS_CENSOR")),
            code_system="MEDS",
            value_text="source=censor",
            source_table="Censor",
            provenance_id=sid,
        )
    )

