"""Cohort tables around ECGs: comorbidity flags, deaths, labels and splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.exprs import floor_days, fractional_days, minus_years, strip
from tidemark.operators.ordering import first_per_key, with_position
from tidemark.sources.tables import order_struct

# Disease history map: ICD-9 and ICD-10 code prefixes (upper case) per disease.
DISEASE_PREFIXES = {
    "circulatory": {9: ["39", "40", "41", "42", "43", "44", "45"], 10: ["I"]},
    "endocrine": {9: ["24", "25", "26", "27"], 10: ["E"]},
    "respiratory": {9: ["46", "47", "48", "49", "50", "51"], 10: ["J"]},
}

# Stratification folds whose ECGs form the holdout set.
HOLDOUT_FOLDS = (0, 2, 4, 6, 9, 10, 14, 17)

# Dispositions that record a death in an abstract (exact trimmed text).
DEATH_DISPOSITIONS = ("7", "8", "10", "11")

# End of follow-up for subjects without a recorded death.
CENSOR_DATE = "2021-09-30 00:00:00"


# --------------------------------------------------------------------------
# Comorbidity flags
# --------------------------------------------------------------------------


def _starts_any(code, prefixes):
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | code.startswith(p)
    return cond


def disease_flags_for_version(code, version=None):
    """0/1 per disease for a code of a known version (or of any version)."""
    out = {}
    for disease, by_version in DISEASE_PREFIXES.items():
        if version is None:
            prefixes = by_version[9] + by_version[10]
            out[disease] = _starts_any(code, prefixes)
        else:
            out[disease] = F.when(version == 9, _starts_any(code, by_version[9])).when(
                version == 10, _starts_any(code, by_version[10])
            ).otherwise(F.lit(False))
    return out


def parse_code_list(text):
    """List-like code text (``['I10','E119']``, ``I10, E119``) as an array of
    upper-cased codes; quotes, brackets and spaces dropped."""
    cleaned = F.upper(F.regexp_replace(text, r"[\[\]'\"\s]", ""))
    return F.filter(F.split(cleaned, ","), lambda c: c != "")


def code_set(*lists: Column) -> Column:
    """The ascending distinct codes of several list-like texts, in any of the
    spellings of :func:`parse_code_list`; nulls count as empty."""
    parsed = [F.coalesce(parse_code_list(text), F.array().cast("array<string>")) for text in lists]
    return F.array_sort(F.array_distinct(F.concat(*parsed)))


def _visit_evidence(diagnoses: DataFrame, visit: str, ends: DataFrame) -> DataFrame:
    """Per subject and visit with a mapped disease: 0/1 per disease and the visit's ``_end``."""
    flags = disease_flags_for_version(F.upper(strip(F.col("icd_code"))), F.col("icd_version"))
    found = diagnoses.filter(F.col("subject_id").isNotNull()).groupBy("subject_id", visit).agg(
        *[F.max(flag.cast("int")).alias(d) for d, flag in flags.items()]
    )
    return found.filter(F.greatest(*flags) > 0).join(ends, visit, "left")


def comorbidity_flags(records: DataFrame, anchored: DataFrame, admissions: DataFrame, diagnoses: DataFrame,
                      years: int = 5, ed_diagnoses: DataFrame | None = None, edstays: DataFrame | None = None) -> DataFrame:
    """0/1 ``hx_<disease>`` per ECG row from its own code lists and from the
    subject's hospital diagnoses of the linked admission or of admissions
    ending in ``[anchor - years, anchor]``.

    ``anchored`` is ``records`` with ``anchor_time``.  With ``ed_diagnoses`` (``stay_id,
    icd_code, icd_version`` and perhaps ``subject_id``) and ``edstays``, emergency diagnoses of the linked stay and of stays
    that ended in the window count too.

    ECGs and visits are put in one order of time per subject, and each disease's
    latest visit so far is carried along, so every table is read once and a
    subject with many visits costs in proportion.
    """
    if years < 1:
        raise ValueError("the look-back must span at least one year")
    diseases = list(DISEASE_PREFIXES)
    ends = first_per_key(admissions.filter(F.col("hadm_id").isNotNull()), "hadm_id", order_struct(), ["admittime", "dischtime"])
    visits = _visit_evidence(diagnoses, "hadm_id", ends.select("hadm_id", F.coalesce("dischtime", "admittime").alias("_end")))
    links = {"hadm_id": "hosp_hadm_id"}
    if ed_diagnoses is not None:
        links["stay_id"] = "ed_stay_id"
        stays = first_per_key(edstays.filter(F.col("stay_id").isNotNull()), "stay_id", order_struct(), ["subject_id", "intime", "outtime"])
        owner = stays.select("stay_id", F.col("subject_id").alias("_owner"))
        told = F.col("subject_id") if "subject_id" in ed_diagnoses.columns else F.lit(None)
        coded = ed_diagnoses.join(owner, "stay_id", "left").withColumn("subject_id", F.coalesce(told.cast("bigint"), "_owner"))
        stay_ends = stays.select("stay_id", F.coalesce("outtime", "intime").alias("_end"))
        visits = visits.unionByName(_visit_evidence(coded, "stay_id", stay_ends), allowMissingColumns=True)

    codes = code_set(F.col("ed_diag_ed"), F.col("hosp_diag_hosp"), F.col("all_diag_all"))
    ecgs = anchored.select(
        F.struct("study_id", codes.alias("codes")).alias("_ecg"), "subject_id", F.col("anchor_time").alias("_end"),
        *[F.col(link).alias(visit) for visit, link in links.items()],
    )
    so_far = Window.partitionBy("subject_id").orderBy("_end")
    line = ecgs.unionByName(visits, allowMissingColumns=True).select(
        "*", *[F.max(F.when(F.col(d) == 1, F.col("_end"))).over(so_far).alias(f"_last_{d}") for d in diseases]
    )
    for visit in links:
        same = Window.partitionBy("subject_id", visit)
        line = line.select("*", *[F.when(F.col(visit).isNotNull(), F.max(d).over(same)).alias(f"_{visit}_{d}") for d in diseases])

    def flag(d: str) -> Column:
        own = F.exists(F.col("_ecg.codes"), lambda c: disease_flags_for_version(c)[d])
        recent = F.col(f"_last_{d}") >= minus_years(F.col("_end"), years)
        linked = [F.col(f"_{visit}_{d}") == 1 for visit in links]
        return F.greatest(*[F.coalesce(hit, F.lit(False)) for hit in (own, recent, *linked)]).cast("int").alias(f"hx_{d}")

    return line.filter(F.col("_ecg").isNotNull()).select("subject_id", "_ecg.study_id", F.col("_end").alias("anchor_time"), *map(flag, diseases))


def disease_prevalence(flags: DataFrame, diseases=None) -> DataFrame:
    """Per disease: ECGs with the flag, their percentage, and a display text
    like ``1,234 (12.34%)``."""
    diseases = diseases or list(DISEASE_PREFIXES)
    sums = flags.agg(F.count(F.lit(1)).alias("_total"), *[F.sum(f"hx_{d}").alias(d) for d in diseases])
    long = sums.select(
        "_total",
        F.inline(F.array(*[F.struct(F.lit(d).alias("disease"), F.col(d).alias("n"), F.lit(i).alias("_order"))
                           for i, d in enumerate(diseases)])),
    )
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    pct = F.coalesce(F.try_divide(n * F.lit(100.0), F.col("_total").cast("double")), F.lit(0.0))
    return long.select(
        "disease",
        n.alias("n"),
        pct.alias("pct"),
        F.concat(F.format_number(n, 0), F.lit(" ("), F.format_string("%.2f", F.round(pct, 2)), F.lit("%)")).alias("display"),
    )


# --------------------------------------------------------------------------
# Deaths
# --------------------------------------------------------------------------


def mimic_death_table(patients: DataFrame, admissions: DataFrame, tolerance_days: float = 1.0) -> DataFrame:
    """Recorded date of death reconciled with in-hospital death times."""
    dod = first_per_key(patients.filter(F.col("subject_id").isNotNull()), "subject_id", order_struct(), ["dod"])
    hosp = admissions.filter((F.col("hospital_expire_flag") == 1) & F.col("deathtime").isNotNull()).groupBy("subject_id").agg(
        F.min("deathtime").alias("in_hosp_deathtime"), F.count(F.lit(1)).alias("n_death_admissions")
    )
    j = dod.join(hosp, "subject_id", "full").filter(F.col("subject_id").isNotNull())
    diff = fractional_days(F.col("dod"), F.col("in_hosp_deathtime"))
    return j.select(
        F.col("subject_id").cast("bigint"),
        "dod",
        "in_hosp_deathtime",
        F.col("n_death_admissions").cast("bigint"),
        F.col("dod").isNotNull().alias("death_in_patients"),
        F.col("in_hosp_deathtime").isNotNull().alias("death_in_hosp"),
        F.coalesce("dod", "in_hosp_deathtime").alias("death_time"),
        diff.alias("time_diff_days"),
        F.coalesce(F.abs(diff) <= F.lit(tolerance_days), F.lit(False)).alias("is_consistent"),
    )


def death_time_disagreements(deaths: DataFrame) -> DataFrame:
    return deaths.filter(F.col("dod").isNotNull() & F.col("in_hosp_deathtime").isNotNull() & ~F.col("is_consistent")).select(
        "subject_id", "dod", "in_hosp_deathtime", "time_diff_days"
    )


def subject_universe(*tables: DataFrame) -> DataFrame:
    """Distinct non-null ``PATID`` over several tables (already whole numbers)."""
    ids = None
    for t in tables:
        part = t.select(F.col("PATID").cast("bigint").alias("PATID"))
        ids = part if ids is None else ids.unionByName(part)
    return ids.filter(F.col("PATID").isNotNull()).distinct()


def _first_present(df: DataFrame, names):
    return next((c for c in names if c in df.columns), None)


def vital_status_deaths(vital: DataFrame) -> DataFrame:
    """Death evidence from vital status: ``DEATHDATE`` (or ``DETHDATE``).
    Needs the file-order columns; returns ``PATID, death_date, _file, _row``."""
    col = _first_present(vital, ("DEATHDATE", "DETHDATE"))
    date = F.col(col).cast("timestamp_ntz") if col else F.lit(None).cast("timestamp_ntz")
    return vital.select(F.col("PATID").cast("bigint").alias("PATID"), date.alias("death_date"), "_file", "_row")


def registry_deaths(registry: DataFrame) -> DataFrame:
    """Death evidence from the person registry: rows with ``DEATH_IND`` 1 or
    an end reason of ``died`` (any case), dated by the registry end date."""
    col = _first_present(registry, ("PERS_REAP_END_DATE", "PERS_REAP_END_DT", "PERS_REAP_END"))
    if col is None or "DEATH_IND" not in registry.columns:
        return registry.sparkSession.createDataFrame([], "PATID bigint, death_date timestamp_ntz, _file string, _row bigint")
    died = F.coalesce(F.col("DEATH_IND").cast("string").try_cast("double") == 1, F.lit(False))
    if "PERS_REAP_END_RSN_CODE_GRP" in registry.columns:
        died = died | F.coalesce(F.lower(strip(F.col("PERS_REAP_END_RSN_CODE_GRP"))) == "died", F.lit(False))
    return registry.filter(died).select(
        F.col("PATID").cast("bigint").alias("PATID"), F.col(col).cast("timestamp_ntz").alias("death_date"), "_file", "_row"
    )


def ahs_death_table(subjects: DataFrame, dad: DataFrame, sources=None) -> DataFrame:
    """One death date and source per subject, by source priority.

    ``sources`` is an ordered list of ``(name, DataFrame[PATID, death_date,
    _file, _row])`` evidence tables, highest priority first; the abstracts'
    death dispositions are always the last source.  Within a source the
    first dated row in file order wins, not the earliest date.
    """
    dad_deaths = dad.filter(strip(F.col("DISP")).isin(*DEATH_DISPOSITIONS) & F.col("DISDATE_DT").isNotNull()).select(
        "PATID", F.col("DISDATE_DT").alias("death_date"), "_file", "_row"
    )
    tagged = None
    for priority, (name, df) in enumerate(list(sources or []) + [("DAD", dad_deaths)]):
        part = df.filter(F.col("death_date").isNotNull() & F.col("PATID").isNotNull()).select(
            "PATID", "death_date", F.lit(name).alias("death_source"),
            F.struct(F.lit(priority).alias("p"), F.col("_file"), F.col("_row")).alias("_rank"),
        )
        tagged = part if tagged is None else tagged.unionByName(part)
    best = tagged.groupBy("PATID").agg(F.min_by(F.struct("death_date", "death_source"), F.col("_rank")).alias("_b"))
    return subjects.join(best, "PATID", "left").select(
        "PATID", F.col("_b.death_date").alias("death_date"), F.col("_b.death_source").alias("death_source")
    )


def death_audit(deaths: DataFrame) -> DataFrame:
    """Subjects per death source (null as ``none``) and their share."""
    counts = deaths.groupBy(F.coalesce(F.col("death_source"), F.lit("none")).alias("death_source")).agg(
        F.count(F.lit(1)).alias("n")
    )
    total = deaths.count()
    return counts.select(
        "death_source", F.col("n").cast("bigint"), (F.col("n") / F.lit(total) if total else F.lit(0.0)).cast("double").alias("share")
    )


def death_within(days, index_time: Column, event_time: Column, death_event: Column) -> Column:
    """1 for a death at most ``days`` whole days after the index time, 0 for a
    subject followed for longer than that, null for a censored one."""
    d = floor_days(event_time, index_time)
    return F.when((d <= days) & death_event, F.lit(1)).when(d > days, F.lit(0))


def horizon_labels(outcomes: DataFrame, horizons=(30, 365), keep_censored: bool = False) -> DataFrame:
    """:func:`death_within` each horizon, one row per horizon.

    ``outcomes`` has ``patient_id, ecg_time, event_time, death_event``.  Censored
    rows are dropped unless ``keep_censored``.
    """
    rows = outcomes.filter(F.col("patient_id").isNotNull() & F.col("ecg_time").isNotNull())
    per = rows.select("*", F.explode(F.array(*[F.lit(h) for h in horizons])).alias("horizon_days"))
    within = death_within(F.col("horizon_days"), F.col("ecg_time"), F.col("event_time"), F.col("death_event"))
    label = F.coalesce(within.cast("string"), F.lit("censored"))
    out = per.select("patient_id", "ecg_time", F.col("horizon_days").cast("int"), label.alias("label_class"))
    if keep_censored:
        return out
    return out.filter(F.col("label_class") != "censored").select(
        "patient_id", "ecg_time", "horizon_days", F.col("label_class").cast("int").alias("death_label")
    )


def ecg_outcomes(ecg: DataFrame, deaths: DataFrame, censor_date=CENSOR_DATE) -> DataFrame:
    """Per ECG row: index time, death time (or end of follow-up) and whether
    it is a death."""
    j = ecg.join(deaths.select("PATID", "death_date"), "PATID", "left")
    return j.select(
        F.col("PATID").alias("patient_id"),
        F.col("dateAcquired").alias("ecg_time"),
        F.coalesce(F.col("death_date"), F.lit(str(censor_date)).try_cast("timestamp_ntz")).alias("event_time"),
        F.col("death_date").isNotNull().alias("death_event"),
    )


# --------------------------------------------------------------------------
# Splits and record sets
# --------------------------------------------------------------------------


def split_random(ids: DataFrame, dev_ratio: float = 0.6, seed: int = 42) -> DataFrame:
    """Seeded subject split with exactly ``floor(n * dev_ratio)`` in
    ``development`` and the rest in ``holdout``.

    Subjects are ranked by a seeded 64-bit hash of their id (ties by id), so
    membership depends only on the seed and the ids, never on partitioning.
    """
    distinct = ids.select(F.col("patient_id").cast("string")).filter(F.col("patient_id").isNotNull()).distinct()
    n = distinct.count()
    k = int(n * dev_ratio)
    ranked = with_position(distinct, [F.xxhash64(F.lit(seed), F.col("patient_id")).asc(), F.col("patient_id").asc()], "_rank")
    return ranked.select(
        "patient_id", F.when(F.col("_rank") <= k, F.lit("development")).otherwise(F.lit("holdout")).alias("split")
    )


def split_by_fold(labelled: DataFrame, records: DataFrame) -> DataFrame:
    """Subjects split by the stratification fold of their first labelled ECG
    (rows with a known age that are in the record list)."""
    rows = labelled.filter(F.col("age").isNotNull()).join(
        records.select("study_id").filter(F.col("study_id").isNotNull()).distinct(), "study_id", "left_semi"
    )
    first = first_per_key(rows.filter(F.col("subject_id").isNotNull()), "subject_id", order_struct(), ["study_id", "strat_fold"])
    return first.select(
        "subject_id", "study_id", "strat_fold",
        F.when(F.col("strat_fold").isin(*HOLDOUT_FOLDS), F.lit("holdout")).otherwise(F.lit("development")).alias("split"),
    )


def first_holdout_ecg(records: DataFrame) -> DataFrame:
    """Each subject's earliest holdout ECG (ties to the smaller study id)."""
    rows = records.filter(F.col("ecg_time").isNotNull() & F.col("strat_fold").isin(*HOLDOUT_FOLDS) & F.col("subject_id").isNotNull())
    best = rows.groupBy("subject_id").agg(
        F.min_by(F.struct("study_id", "ecg_time"), F.struct("ecg_time", "study_id")).alias("_b")
    )
    return best.select("subject_id", "_b.study_id", "_b.ecg_time")


def record_sets(assignment: DataFrame) -> DataFrame:
    """ECG ids per named record set from a fold assignment
    ``(ecg_id, fold, subset)`` where subset is train, test or holdout:
    development is fold 1 train plus test, full adds the holdout."""
    dev = assignment.filter((F.col("fold") == 1) & F.col("subset").isin("train", "test"))
    hold = assignment.filter(F.col("subset") == "holdout")
    return (
        dev.select(F.lit("development").alias("set_name"), "fold", "ecg_id")
        .unionByName(hold.select(F.lit("holdout").alias("set_name"), "fold", "ecg_id"))
        .unionByName(dev.unionByName(hold).select(F.lit("full").alias("set_name"), "fold", "ecg_id"))
    )


__all__ = [
    "DISEASE_PREFIXES",
    "HOLDOUT_FOLDS",
    "comorbidity_flags",
    "disease_prevalence",
    "mimic_death_table",
    "death_time_disagreements",
    "subject_universe",
    "ahs_death_table",
    "death_audit",
    "horizon_labels",
    "ecg_outcomes",
    "split_random",
    "split_by_fold",
    "first_holdout_ecg",
    "record_sets",
    "attach_deaths",
]


def attach_deaths(demographics: DataFrame, deaths: DataFrame) -> DataFrame:
    """Demographics of the subjects in the resolved death table, with their
    death date and source (the input to censoring)."""
    return demographics.drop("death_date").join(deaths.select("PATID", "death_date", "death_source"), "PATID", "inner")
