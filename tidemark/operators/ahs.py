"""Extractors for AHS-shaped administrative tables.

Abstracts and emergency visits are wide rows with numbered code slots.  Slots
are unpivoted with one ``inline`` over an array of ``(slot, code, time)``
structs, so each source row is read once and no self-union is planned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.exprs import (
    audit_text,
    clean_description,
    clean_text,
    concat_code,
    lookup,
    nan_to_null,
    parse_number,
    sex_code,
    strict_result,
    strip,
    unwrap_id,
)
from tidemark.functions.schema import is_valid_event
from tidemark.operators.codes import longest_prefix
from tidemark.operators.events import event_struct, explode_events, finish, single_event
from tidemark.operators.ordering import file_position, first_per_key
from tidemark.sources.tables import order_struct

DAD_TABLE = "rmt22884_dad_20211105"
ED_TABLE = "rmt22884_ed_20211105"
ECG_TABLE = "AHS_ECG"
ECG_MEASUREMENTS_TABLE = "Globalmeasurements"
LAB_TABLE = "rmt22884_lab"
PIN_TABLE = "PIN"
# End of follow-up for subjects without a recorded death.
CENSOR_DATE = "2021-09-30 00:00:00"

# Admission categories kept as they are; anything else is "Unknown".
ADMIT_CATEGORIES = ("N", "U", "L")

# Discharge disposition labels, keyed on the exact code text ("7" and "07" differ).
DISPOSITION_LABELS = {
    "1": "Discharged - visit concluded",
    "2": "Discharged from program or clinic - will not return for further care. (This refers only to the last visit of a service recipient discharged from a treatment program at which he/she has been seen for repeat services)",
    "3": "Left against medical advice (Intended care not completed)",
    "4": "Service recipient admitted as an inpatient to Critical Care Unit or OR in own facility",
    "5": "Service recipient admitted as an inpatient to other area in own facility",
    "6": "Service recipient transferred to another acute care facility (includes psychiatric, rehab, oncology and pediatric facilities)",
    "7": "DAA (died after arrival) - Service recipient expired in ambulatory care service",
    "8": "DOA (dead on arrival) - Service recipient dead on arrival to ambulatory care service",
    "9": "Left without being seen. (Not seen by a professional service provider)",
    "0": "No doctor available - service recipient asked to return later",
    "01": "Discharged Home (private dwelling, not an institution; no support services",
    "02": "Patient registered, left without being seen (LWBS), or treated by a service provider (before triage if ED visit)",
    "03": "Patient triaged and then left the emergency department before further assessment by a service provider (for example, physician, nurse, allied health provider) (patient registered)",
    "04": "Patient triaged (if ED Visit), registered and assessed by a service provider (for example, physician) and left without treatment",
    "05": "Patient triaged (if ED Visit), registered, and assessed by a service provider and treatment initiated; left against medical advice (LAMA) before treatment completed",
    "06": "Admitted into reporting facility as an in-patient to critical care unit or operating room directly from an ambulatory care visit functional centre",
    "07": "Admitted into reporting facility as an in-patient to another unit of the reporting facility directly from an ambulatory care visit functional centre",
    "08": "Transferred to another acute care facility directly from an ambulatory care visit functional centre. Includes transfers to another acute care facility with entry through the emergency department",
    "09": "Transferred to another non-acute care facility directly from an ambulatory care visit functional centre (for example, stand-alone rehabilitation or stand-alone mental health facility).",
    "10": "Death after arrival (DAA)—Patient expires after initiation of the ambulatory care visit. Resuscitative measures (for example, cardiopulmonary resuscitation or CPR) may occur during the visit but are not successful.",
    "11": "Death On Arrival (DOA)—Patient is dead on arrival to the ambulatory care service. Generally there is no intent to resuscitate (for example, perform CPR). Includes cases where the patient is brought in for pronouncement of death.",
    "12": "Intra facility transfer to day surgery",
    "13": "Intra-facility transfer to the emergency department",
    "14": "Intra-facility transfer to clinic",
    "15": "Discharged to place of residence (Institution for example, Nursing or Retirement Home or Chronic Care; Private Dwelling with Home Care, VON, Meals on Wheels, etc.; or Jail)",
}

# Local lab test codes mapped to (LOINC code, unit).
LAB_LOINC = {
    "HGB": ("718-7", "g/L"),
    "HGB1": ("718-7", "g/L"),
    "K": ("2823-3", "mmol/L"),
    "IK": ("2823-3", "mmol/L"),
    "UAK": ("2823-3", "mmol/L"),
    "KR": ("2823-3", "mmol/L"),
    "WBK": ("2823-3", "mmol/L"),
    "NA": ("2951-2", "mmol/L"),
    "CREA": ("2160-0", "µmol/L"),
    "CCREA1": ("2160-0", "µmol/L"),
    "FCREA": ("2160-0", "µmol/L"),
    "GFR": ("62238-1", "mL/min/1.73m²"),
    "GFRE1": ("62238-1", "mL/min/1.73m²"),
    "GFR2": ("62238-1", "mL/min/1.73m²"),
    "GFRF2": ("62238-1", "mL/min/1.73m²"),
    "GFRF1": ("62238-1", "mL/min/1.73m²"),
    "CREGF": ("62238-1", "mL/min/1.73m²"),
    "TROP": ("10839-9", "ng/L"),
    "TROPI": ("10839-9", "ng/L"),
    "TROPI1": ("10839-9", "ng/L"),
    "TROPI3": ("10839-9", "ng/L"),
    "684792.00": ("10839-9", "ng/L"),
    "6703961.00": ("10839-9", "ng/L"),
    "TROPTHS": ("67151-1", "ng/L"),
    "TROPTN": ("67151-1", "ng/L"),
    "TROPTSQ": ("67151-1", "ng/L"),
    "TROPTSQN": ("67151-1", "ng/L"),
    "29919347.00": ("67151-1", "ng/L"),
    "29919350.00": ("67151-1", "ng/L"),
    "BNP": ("30934-4", "ng/L"),
    "BNP1": ("30934-4", "ng/L"),
    "NTBNP": ("33762-6", "ng/L"),
    "BNPNT": ("33762-6", "ng/L"),
    "PBNP": ("33762-6", "ng/L"),
    "31470156.00": ("33762-6", "ng/L"),
}

# ECG measurement columns mapped to (event code, unit).
ECG_MEASUREMENTS = {
    "heartrate": ("ECG//HR", "beats/min"),
    "rrint": ("ECG//RR", "ms"),
    "pdur": ("ECG//P_DURATION", "ms"),
    "print": ("ECG//PR", "ms"),
    "qrsdur": ("ECG//QRS", "ms"),
    "qtint": ("ECG//QT", "ms"),
    "qtcb": ("ECG//QTC", "ms"),
    "qrsfrontaxis": ("ECG//QRS_AXIS", "°"),
    "tfrontaxis": ("ECG//T_AXIS", "°"),
    "atrialrate": ("ECG//ATRIAL_RATE", "beats/min"),
    "qtcf": ("ECG//QTC_FRIDERICIA", "ms"),
    "pfrontaxis": ("ECG//P_AXIS", "°"),
    "stfrontaxis": ("ECG//ST_AXIS_FRONTAL", "°"),
    "sthorizaxis": ("ECG//ST_AXIS_HORIZONTAL", "°"),
    "thorizaxis": ("ECG//T_AXIS_HORIZONTAL", "°"),
    "qrshorizaxis": ("ECG//QRS_AXIS_HORIZONTAL", "°"),
    "i40frontaxis": ("ECG//I40_AXIS", "°"),
    "t40frontaxis": ("ECG//T40_AXIS", "°"),
    "qonset": ("ECG//Q_ONSET", "ms"),
    "tonset": ("ECG//T_ONSET", "ms"),
}


def _sid(col="PATID"):
    """Subject id as integer text, also where the table holds it as a double."""
    return F.col(col).try_cast("decimal(38,0)").cast("string")


def admit_category(col):
    """``N``, ``U`` or ``L`` exactly as stored, else ``Unknown``."""
    return F.when(col.isin(*ADMIT_CATEGORIES), col).otherwise(F.lit("Unknown"))


def disposition_label(col):
    """Label of a disposition code (exact text), else ``Unknown``."""
    return lookup(DISPOSITION_LABELS, col, "Unknown")


def ahs_admissions(dad: DataFrame, with_class: bool = False) -> DataFrame:
    """Admission and discharge event per abstract with a subject; null times
    are kept so the two events always pair up."""
    rows = dad.filter(F.col("PATID").isNotNull())
    extra_start = {"encounter_class": F.col("ADMITCAT")} if with_class else {}
    extra_end = {"encounter_class": F.col("DISP")} if with_class else {}
    common = dict(subject_id=_sid(), code_system="EVENT", source_table=DAD_TABLE)
    start = event_struct(
        time=F.col("ADMITDATE_DT"), event_type="encounter.start",
        code=concat_code("ADMIT", "HOSP", admit_category(F.col("ADMITCAT"))), **common, **extra_start,
    )
    end = event_struct(
        time=F.col("DISDATE_DT"), event_type="encounter.end",
        code=concat_code("DISCHARGE", "HOSP", disposition_label(F.col("DISP"))), **common, **extra_end,
    )
    return finish(explode_events(rows, start, end))


def ahs_ed_visits(ed: DataFrame) -> DataFrame:
    """One arrival event per emergency visit with a subject and a time."""
    rows = ed.filter(F.col("PATID").isNotNull() & F.col("VISIT_DATE_DT").isNotNull())
    return finish(
        single_event(
            rows,
            subject_id=_sid(),
            time=F.col("VISIT_DATE_DT"),
            event_type="ed_visit",
            code=concat_code("ADMIT", "ED", F.col("ADMITBYAMB")),
            code_system="AHS_ED",
            source_table=ED_TABLE,
        )
    )


def code_slots(n: int, prefix: str, time_col: str, date_suffix: str | None = None, fallback_time: str | None = None):
    """Array of ``(slot, code, time)`` structs for slots ``prefix1..prefixN``.

    ``code`` is trimmed; with ``date_suffix`` each slot has its own date,
    falling back to ``fallback_time``.
    """
    structs = []
    for i in range(1, n + 1):
        t = F.col(time_col)
        if date_suffix:
            t = F.coalesce(F.col(f"{prefix.replace('CODE', 'STDT')}{i}{date_suffix}"), F.col(fallback_time))
        structs.append(F.struct(F.lit(i).alias("slot"), strip(F.col(f"{prefix}{i}")).alias("code"), t.alias("time")))
    return F.array(*structs)


def _slot_events(rows, slots, code_prefix, event_type, source_table, codebook=None):
    unpivoted = rows.select(_sid().alias("_sid"), F.inline(slots)).filter(
        F.col("code").isNotNull() & (F.col("code") != "") & F.col("time").isNotNull()
    )
    if codebook is not None:
        text = clean_description(F.col("description"), "unknown code", "<na>")
        described = longest_prefix(unpivoted, codebook, vocab_col=None).select("code", text.alias("description"))
        unpivoted = unpivoted.join(described, "code", "left")
    else:
        unpivoted = unpivoted.withColumn("description", F.lit(None).cast("string"))
    return single_event(
        unpivoted,
        subject_id=F.col("_sid"),
        time=F.col("time"),
        event_type=event_type,
        code=F.concat(F.lit(code_prefix), F.col("code")),
        value_num=F.col("slot").cast("string"),
        value_text=F.col("description"),
        source_table=source_table,
    )


def ahs_diagnoses(dad: DataFrame, ed: DataFrame, codebook: DataFrame | None = None) -> DataFrame:
    """Diagnosis events from abstract slots 1..25 (at admission) and visit
    slots 1..10 (at the visit).  ``value_num`` is the slot number, so blank
    slots leave gaps.  With a ``codebook`` each event carries the description
    of its code's longest known prefix."""
    d = dad.filter(F.col("PATID").isNotNull() & F.col("ADMITDATE_DT").isNotNull())
    e = ed.filter(F.col("PATID").isNotNull() & F.col("VISIT_DATE_DT").isNotNull())
    from_dad = _slot_events(d, code_slots(25, "DXCODE", "ADMITDATE_DT"), "DIAGNOSIS//ICD10CA//", "diagnosis", DAD_TABLE, codebook)
    from_ed = _slot_events(e, code_slots(10, "DXCODE", "VISIT_DATE_DT"), "DIAGNOSIS//ICD10CA//", "diagnosis", ED_TABLE, codebook)
    return finish(from_dad.unionByName(from_ed))


def ahs_procedures(dad: DataFrame, codebook: DataFrame | None = None) -> DataFrame:
    """Procedure events from abstract slots 1..20, each at its own date or
    else the admission date; rows still without a time are dropped.  A
    ``codebook`` describes them as in :func:`ahs_diagnoses`."""
    d = dad.filter(F.col("PATID").isNotNull())
    slots = code_slots(20, "PROCCODE", "ADMITDATE_DT", date_suffix="_DT", fallback_time="ADMITDATE_DT")
    return finish(_slot_events(d, slots, "PROCEDURE//CCI//", "procedures", DAD_TABLE, codebook))


def ahs_ecgs(ecg: DataFrame) -> DataFrame:
    """Waveform events carrying the unwrapped tracing id; ``provenance_id``
    is the 1-based position among kept rows in file order."""
    kept = file_position(ecg.filter(F.col("PATID").isNotNull() & F.col("dateAcquired").isNotNull()), "_pos")
    return finish(
        single_event(
            kept,
            subject_id=_sid(),
            time=F.col("dateAcquired"),
            event_type="ECG",
            code="ECG//WAVEFORM",
            code_system=ECG_TABLE,
            value_text=F.coalesce(unwrap_id(F.col("ecgId")), F.lit("")),
            source_table=ECG_TABLE,
            provenance_id=F.col("_pos").cast("string"),
        )
    )


def ed_visit_details(ed: DataFrame) -> DataFrame:
    """Visit events with visit type, filled diagnosis and procedure slot
    counts and a readable summary; blank strings count as filled."""
    kept = file_position(ed.filter(F.col("PATID").isNotNull() & F.col("VISIT_DATE_DT").isNotNull()), "_pos")
    dx = F.size(F.filter(F.array(*[F.col(f"DXCODE{i}") for i in range(1, 11)]), lambda c: c.isNotNull()))
    px = F.size(F.filter(F.array(*[F.col(f"PROCCODE{i}") for i in range(1, 11)]), lambda c: c.isNotNull()))
    text = audit_text(
        ("patid", F.col("PATID").cast("string")),
        ("visit_date", F.date_format(F.col("VISIT_DATE_DT"), "yyyy-MM-dd")),
        ("dx_count", dx.cast("string")),
        ("proc_count", px.cast("string")),
    )
    return finish(
        single_event(
            kept,
            subject_id=_sid(),
            time=F.col("VISIT_DATE_DT"),
            event_type="ed_visit",
            code=concat_code("ADMIT", "ED", F.col("ADMITBYAMB")),
            code_system="AHS_ED",
            value_text=text,
            source_table=ED_TABLE,
            provenance_id=F.col("_pos").cast("string"),
            encounter_type="emergency_department",
            diagnosis_count=dx.cast("string"),
            procedure_count=px.cast("string"),
        )
    )


def ahs_censor(deaths: DataFrame) -> DataFrame:
    """One death event at ``death_date``, or a censoring event at the end of
    follow-up, per subject of a resolved death table ``(PATID, death_date)``."""
    sid = _sid()
    dead = F.col("death_date").isNotNull()
    return finish(
        single_event(
            deaths.filter(F.col("PATID").isNotNull()),
            subject_id=sid,
            time=F.coalesce(F.col("death_date"), F.lit(CENSOR_DATE).try_cast("timestamp_ntz")),
            event_type="demographics.death",
            code=F.when(dead, F.lit("MEDS_DEATH")).otherwise(F.lit("MEDS_CENSOR")),
            code_system="MEDS",
            value_text="source=censor",
            source_table="Censor",
            provenance_id=sid,
        )
    )


def ahs_labs(labs: DataFrame) -> DataFrame:
    """Lab events; known local test codes map to LOINC codes and units.

    ``labs`` has ``PATID, TEST_VRFY_DTTM, TEST_CD, TEST_RSLT`` and optionally
    ``TEST_NM, TEST_UOFM`` (text; bytes are decoded as UTF-8, bad bytes
    dropped).  The result is parsed as a leading comparator and number.
    ``provenance_id`` is the position in file order (needs ``_file``/``_row``).
    """
    def text(name):
        if name not in labs.columns:
            return F.lit(None).cast("string")
        col = F.col(name)
        if dict(labs.dtypes)[name] == "binary":
            col = F.regexp_replace(F.make_valid_utf8(col.cast("string")), "�", "")
        return strip(col)

    crosswalk = labs.sparkSession.createDataFrame(
        [(k, v[0], v[1]) for k, v in LAB_LOINC.items()], "_cd string, _loinc string, _loinc_unit string"
    )
    rows = file_position(labs.filter(F.col("PATID").isNotNull() & F.col("TEST_VRFY_DTTM").isNotNull()), "_pos")
    rows = rows.select("*", F.upper(text("TEST_CD")).alias("_cd"), text("TEST_NM").alias("_nm"),
                       text("TEST_RSLT").alias("_raw"), text("TEST_UOFM").alias("_unit"))
    # The crosswalk is a fixed 35-row literal table.
    rows = rows.join(F.broadcast(crosswalk), "_cd", "left")
    comparator, value = strict_result(F.col("_raw"))
    raw = F.when(F.col("_raw") != "", F.col("_raw"))
    name = F.when(F.col("_nm") != "", F.col("_nm"))
    has_name = "TEST_NM" in labs.columns
    value_text = audit_text(("test", name), ("raw", raw)) if has_name else F.coalesce(raw, F.lit(""))
    out = single_event(
        rows,
        subject_id=_sid(),
        time=F.col("TEST_VRFY_DTTM"),
        event_type="lab",
        code=F.when(F.col("_loinc").isNotNull(), F.concat(F.lit("LAB//LOINC//"), F.col("_loinc")))
        .otherwise(F.concat(F.lit("LAB//AHS//"), F.col("_cd"))),
        code_system=F.when(F.col("_loinc").isNotNull(), F.lit("LOINC")).otherwise(F.lit("AHS_LAB")),
        value_num=value.cast("string"),
        value_text=value_text,
        unit=F.coalesce(F.when(F.col("_unit") != "", F.col("_unit")), F.col("_loinc_unit"), F.lit("")),
        comparator=comparator,
        source_table=LAB_TABLE,
        provenance_id=F.col("_pos").cast("string"),
    )
    return finish(out.filter(is_valid_event(F.col("subject_id"), F.col("time"), F.col("code"))))


def ahs_medications(pin: DataFrame) -> DataFrame:
    """Pharmacy dispenses coded by drug class (ATC) with amount, unit, days
    of supply and dispensing site.  Needs the file-order columns."""
    rows = file_position(pin.filter(F.col("PATID").isNotNull() & F.col("DSPN_DATE").isNotNull()), "_pos")
    amt = nan_to_null(F.col("DSPN_AMT_QTY").cast("double"))
    unit = clean_text(F.col("DSPN_AMT_UNT_MSR_CD"))
    supply = nan_to_null(F.col("DSPN_DAY_SUPPLY_QTY").cast("double"))
    text = audit_text(
        ("amt", amt.cast("string")),
        ("unit", unit),
        ("day_supply", F.floor(supply).cast("bigint").cast("string")),
    )
    atc = clean_text(F.col("SUPP_DRUG_ATC_CODE"))
    out = single_event(
        rows,
        subject_id=_sid(),
        time=F.col("DSPN_DATE").cast("timestamp_ntz"),
        event_type="medication.dispense",
        code=F.concat(F.lit("MEDICINE//ATC//"), atc),
        code_system="ATC",
        value_num=amt.cast("string"),
        value_text=text,
        unit=F.coalesce(unit, F.lit("")),
        source_table=PIN_TABLE,
        provenance_id=F.col("_pos").cast("string"),
        site=F.coalesce(clean_text(F.col("INST")), F.lit("")) if "INST" in pin.columns else None,
    )
    return finish(out.filter(is_valid_event(F.col("subject_id"), F.col("time"), F.col("code"))))


def ahs_ecg_measurements(ecg: DataFrame, measurements: DataFrame) -> DataFrame:
    """Measurement events per tracing: the tracing and its measurements join
    on the unwrapped id, and each present, numeric measurement column becomes
    one event with a fixed code and unit."""
    m = measurements.select(
        unwrap_id(F.col("ecgId")).alias("_id"), *[c for c in ECG_MEASUREMENTS if c in measurements.columns]
    )
    e = ecg.select("PATID", "dateAcquired", unwrap_id(F.col("ecgId")).alias("_id"))
    joined = e.join(m, "_id", "inner")
    structs = [
        F.struct(F.lit(code).alias("code"), F.lit(unit).alias("unit"), parse_number(F.col(c)).alias("value"))
        for c, (code, unit) in ECG_MEASUREMENTS.items()
        if c in measurements.columns
    ]
    long = joined.select("PATID", "dateAcquired", "_id", F.inline(F.array(*structs))).filter(F.col("value").isNotNull())
    out = single_event(
        long,
        subject_id=_sid(),
        time=F.col("dateAcquired"),
        event_type="ECG",
        code=F.col("code"),
        code_system=ECG_TABLE,
        value_num=F.col("value").cast("string"),
        unit=F.col("unit"),
        source_table=ECG_MEASUREMENTS_TABLE,
        ecg_id=F.col("_id"),
    )
    return finish(out.filter(is_valid_event(F.col("subject_id"), F.col("time"), F.col("code"))))


def ahs_demographics(demographics: DataFrame) -> DataFrame:
    """Birth and timeless sex events from the first row per subject.

    Birth is at ``DOB``; only when no row of the table has a DOB is 1 January
    of ``Birth_Year`` used instead.  Needs the file-order columns.
    """
    first = first_per_key(
        demographics.filter(F.col("PATID").isNotNull()), "PATID", order_struct(),
        [c for c in ("DOB", "Birth_Year", "SEX") if c in demographics.columns] + ["_file", "_row"],
    )
    has_dob = "DOB" in demographics.columns
    year_birth = (
        F.try_make_timestamp_ntz(F.col("Birth_Year").cast("int"), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
        if "Birth_Year" in demographics.columns else F.lit(None).cast("timestamp_ntz")
    )
    # Whether any row has a date of birth: one scalar, found by the first hit.
    use_dob = has_dob and bool(demographics.filter(F.col("DOB").isNotNull()).limit(1).count())
    if use_dob:
        birth_time, source = F.col("DOB").cast("timestamp_ntz"), F.lit("source=DOB")
    else:
        birth_time, source = year_birth, F.lit("source=Birth_Year")
    first = file_position(first, "_pos")
    common = dict(subject_id=_sid(), source_table="demographics", provenance_id=F.col("_pos").cast("string"))
    birth = F.when(birth_time.isNotNull(), event_struct(
        time=birth_time, event_type="demographics.birth", code="MEDS_BIRTH", code_system="MEDS", value_text=source, **common
    ))
    sex_col = F.col("SEX") if "SEX" in demographics.columns else F.lit(None).cast("string")
    sex = event_struct(
        time=None, event_type="demographics.sex", code=sex_code(sex_col), code_system="GENDER",
        value_text=F.concat(F.lit("SEX="), strip(sex_col)), **common,
    )
    return finish(first.select(F.inline(F.filter(F.array(birth, sex), lambda e: e.isNotNull()))))
