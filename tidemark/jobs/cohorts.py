"""Cohort jobs around ECGs and episodes: linkage, look-back and history
features, deaths, labels and splits.  Each takes ``(spark, tables_dir)``;
jobs that persist a table write it below a fresh work folder and return what
they read back."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.exprs import unwrap_id
from tidemark.jobs.events import ahs_events, mimic_events
from tidemark.operators import audit, cohorts, history_features, readmissions, study, temporal
from tidemark.operators.ahs import ahs_diagnoses
from tidemark.operators.ordering import first_per_key
from tidemark.plans import build
from tidemark.sources import fs
from tidemark.sources.sinks import write_feature_table
from tidemark.sources.tables import load, order_struct


def _persist(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    out = fs.fresh_dir(spark, name)
    write_feature_table(df, out)
    return spark.read.parquet(out)


# ---- linkage -------------------------------------------------------------


def _linkage(spark, d):
    return temporal.link_encounters(
        load(spark, d, "ecg_records"),
        load(spark, d, "admissions", with_order=True),
        load(spark, d, "edstays", with_order=True),
    )


def ecg_encounter_linkage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link ECGs to stays and admissions, persist the table and log its coverage."""
    linked = _persist(spark, _linkage(spark, tables_dir), "ecg-linkage")
    temporal.linkage_coverage(load(spark, tables_dir, "ecg_records"), linked).show(truncate=False)
    return linked


def linkage_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temporal.linkage_coverage(load(spark, tables_dir, "ecg_records"), _linkage(spark, tables_dir))


def _anchored(spark, d):
    return temporal.anchor_times(
        load(spark, d, "ecg_records", with_order=True),
        load(spark, d, "admissions", with_order=True),
        load(spark, d, "edstays", with_order=True),
    )


def anchor_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _anchored(spark, tables_dir).select("subject_id", "study_id", "ecg_time", "anchor_time")


def ecg_comorbidity_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.comorbidity_flags(
        load(spark, tables_dir, "ecg_records", with_order=True),
        _anchored(spark, tables_dir),
        load(spark, tables_dir, "admissions", with_order=True),
        load(spark, tables_dir, "diagnoses_icd"),
    )


def cardiac_readmissions(spark: SparkSession, tables_dir: str, ed_diagnoses: DataFrame) -> DataFrame:
    """Every ECG of a patient discharged alive, with readmission and death within 30
    days and cardiac history; emergency diagnoses are given.  Written as Parquet."""
    records, diagnoses = load(spark, tables_dir, "ecg_records", with_order=True), load(spark, tables_dir, "diagnoses_icd")
    admissions = load(spark, tables_dir, "admissions", with_order=True)
    flags = cohorts.comorbidity_flags(
        records, _anchored(spark, tables_dir), admissions, diagnoses, ed_diagnoses=ed_diagnoses, edstays=load(spark, tables_dir, "edstays", with_order=True)
    )
    study_table = readmissions.readmission_study(records, flags, readmissions.discharges(admissions, diagnoses), _mimic_deaths(spark, tables_dir))
    return _persist(spark, study_table, "readmissions")


def disease_prevalence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.disease_prevalence(ecg_comorbidity_flags(spark, tables_dir))


# ---- look-back flags -----------------------------------------------------


def mimic_ecg_lookback_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag each ECG record whose subject has another event in the prior year."""
    events = mimic_events(spark, tables_dir).filter(~F.col("source_table").eqNullSafe(F.lit("ECG_RECORDS"))).select(
        F.col("subject_id").alias("subject"), "time"
    )
    rows = load(spark, tables_dir, "ecg_records").select("subject_id", "study_id", "ecg_time")
    flagged = temporal.flag_anchors(rows, F.col("subject_id").cast("string"), F.col("ecg_time"), events)
    return _persist(spark, flagged.select("subject_id", "study_id", "ecg_time", "has_EHR_1yr_lookback"), "mimic-lookback")


def _ahs_care_events(spark, d):
    """Subject and time of every AHS event that isn't an ECG."""
    excluded = F.col("source_table").isin("AHS_ECG", "Globalmeasurements")
    return ahs_events(spark, d).filter(F.col("source_table").isNull() | ~excluded).select(F.col("subject_id").alias("subject"), "time")


def ahs_ecg_lookback_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag each AHS ECG with prior-year history and name its waveform file."""
    events = _ahs_care_events(spark, tables_dir)
    rows = load(spark, tables_dir, "ecg").select("PATID", unwrap_id(F.col("ecgId")).alias("ecg_id"), "dateAcquired")
    flagged = temporal.flag_anchors(rows, F.col("PATID").cast("string"), F.col("dateAcquired"), events)
    out = flagged.select(
        "PATID", "ecg_id", "dateAcquired", F.concat(F.col("ecg_id"), F.lit(".xml.npy.gz")).alias("path"), "has_EHR_1yr_lookback"
    )
    return _persist(spark, out, "ahs-lookback")


# ---- episode histories ---------------------------------------------------


def _dx_history(spark, d, days=1825, mode="inp ignore ed"):
    dad, ed = load(spark, d, "dad"), load(spark, d, "ed_visits")
    evidence = temporal.dad_evidence(dad).unionByName(temporal.ed_evidence(ed))
    return temporal.episode_history(load(spark, d, "episodes"), evidence, days, mode).withColumnRenamed("codes", "dx_codes")


def episode_dx_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prior diagnosis codes per episode (five years, inpatient episodes use
    abstracts only), written as Parquet with a native list column."""
    return _persist(spark, _dx_history(spark, tables_dir), "episode-dx-history")


def episode_proc_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prior procedure codes per episode from other inpatient stays."""
    dad, episodes = load(spark, tables_dir, "dad"), load(spark, tables_dir, "episodes")
    evidence = temporal.dad_evidence(dad, "PROCCODE", 20)
    hist = temporal.episode_history(episodes, evidence, 1825, "inp only")
    out = episodes.select("episode_order", "PATID", "start_date").join(hist, "episode_order", "left").select(
        "episode_order", "PATID", "start_date", F.col("codes").alias("proc_codes")
    )
    return _persist(spark, out, "episode-proc-history")


def history_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.history_stats(_dx_history(spark, tables_dir), "dx_codes")


def ecg_history_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ECGs whose subject had a hypertension-coded episode (ICD-10 I10-I15)
    from five years before through the current episode."""
    dad, ed = load(spark, tables_dir, "dad"), load(spark, tables_dir, "ed_visits")
    evidence = temporal.matching_episodes(dad, ed, "I1[0-5]")
    ecg = load(spark, tables_dir, "ecg")
    flagged = temporal.history_flag(ecg, load(spark, tables_dir, "episodes"), evidence)
    return flagged.select("PATID", "ecgId", "dateAcquired", "has_history")


def link_nearest_encounter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temporal.link_nearest_encounter(
        load(spark, tables_dir, "ecg"), load(spark, tables_dir, "dad"), load(spark, tables_dir, "ed_visits")
    )


# ---- audits over AHS tables ---------------------------------------------


def interval_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.interval_audit(load(spark, tables_dir, "dad"), load(spark, tables_dir, "episodes"))


def key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.key_audit(load(spark, tables_dir, "ecg"), load(spark, tables_dir, "episodes"), "episode_order")


# ---- deaths and labels ---------------------------------------------------


def _mimic_deaths(spark, d):
    return cohorts.mimic_death_table(load(spark, d, "patients", with_order=True), load(spark, d, "admissions"))


def mimic_death_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _persist(spark, _mimic_deaths(spark, tables_dir), "mimic-deaths")


def death_time_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.death_time_disagreements(_mimic_deaths(spark, tables_dir))


def subject_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.subject_universe(load(spark, tables_dir, "dad"), load(spark, tables_dir, "ecg"))


_ahs_deaths = build.ahs_deaths


def ahs_death_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _persist(spark, _ahs_deaths(spark, tables_dir), "ahs-deaths")


def death_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.death_audit(_ahs_deaths(spark, tables_dir))


def ahs_censor(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tidemark.operators.ahs import ahs_censor as censor_events

    return censor_events(_ahs_deaths(spark, tables_dir))


def _outcomes(spark, d):
    return cohorts.ecg_outcomes(load(spark, d, "ecg"), _ahs_deaths(spark, d))


def death_horizon_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.horizon_labels(_outcomes(spark, tables_dir))


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    labels = cohorts.horizon_labels(_outcomes(spark, tables_dir), keep_censored=True)
    return audit.label_shares(labels, "horizon_days", [30, 365], "label_class", ["1", "0", "censored"])


# ---- splits --------------------------------------------------------------


def save_split(spark: SparkSession, split: DataFrame, path: str, seed: int, dev_ratio: float) -> DataFrame:
    """Write a split table and its JSON sidecar; return the table read back."""
    split.write.parquet(f"{path}/split")
    stored = spark.read.parquet(f"{path}/split")
    counts = {r["split"]: int(r["n"]) for r in stored.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    fs.write_text(
        spark,
        f"{path}/split.json",
        json.dumps({"seed": seed, "dev_ratio": dev_ratio, "holdout_ratio": round(1 - dev_ratio, 10), "counts": counts}),
    )
    return stored


def load_split(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/split")


def patient_split_random(spark: SparkSession, tables_dir: str) -> DataFrame:
    ids = load(spark, tables_dir, "patients").select(F.col("subject_id").cast("string").alias("patient_id"))
    split = cohorts.split_random(ids, 0.6, 42)
    path = fs.fresh_dir(spark, "patient-split")
    save_split(spark, split, path, 42, 0.6)
    return load_split(spark, path)


def patient_split_by_fold(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = load(spark, tables_dir, "ecg_records", with_order=True)
    return cohorts.split_by_fold(records, records)


def first_ecg_per_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.first_holdout_ecg(load(spark, tables_dir, "ecg_records"))


def record_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ECG ids of the development, holdout and full sets of the study file."""
    study = load(spark, tables_dir, "study_ecgs").filter(F.col("ecgId").isNotNull())
    folds = F.array(*[F.struct(F.lit(i).alias("fold"), F.col(f"fold_{i}").alias("subset")) for i in range(1, 6)])
    return cohorts.record_sets(study.select(unwrap_id(F.col("ecgId")).alias("ecg_id"), F.inline(folds)))


def attach_deaths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each AHS subject's demographics with the resolved death date and source."""
    people = first_per_key(
        load(spark, tables_dir, "study_ecgs", with_order=True).filter(F.col("PATID").isNotNull()), "PATID", order_struct(), ["DOB", "Birth_Year", "SEX"]
    )
    return cohorts.attach_deaths(people, _ahs_deaths(spark, tables_dir))


# ---- mortality study -----------------------------------------------------


def ecg_study_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every assigned AHS ECG with its record set, age, sex, prior-year history
    and death labels, written as Parquet."""
    rows = study.study_rows(load(spark, tables_dir, "ecg"), record_sets(spark, tables_dir))
    known = study.with_outcomes(rows, build.AHS_MORE["demographics"](spark, tables_dir), _ahs_deaths(spark, tables_dir))
    flagged = temporal.flag_anchors(known, F.col("PATID").cast("string"), F.col("ecg_time"), _ahs_care_events(spark, tables_dir))
    return _persist(spark, flagged.select(*known.columns, "has_EHR_1yr_lookback"), "ecg-study")


def study_characteristics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who the mortality study describes: size, age, sex, history and deaths per record set."""
    return study.study_characteristics(ecg_study_table(spark, tables_dir))


def ecg_history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each study ECG's subject had in the year before, per code of a vocabulary
    that only the development set decides on.

    Diagnoses of a hospital stay count from the discharge on, when they become
    known.  Writes the vocabulary, and the features with one folder per set.
    """
    ecgs = ecg_study_table(spark, tables_dir).select("PATID", "ecg_id", "ecg_time", "set_name")
    known = load(spark, tables_dir, "dad").filter(F.col("ADMITDATE_DT").isNotNull()).withColumn("ADMITDATE_DT", F.col("DISDATE_DT"))
    events = ahs_diagnoses(known, load(spark, tables_dir, "ed_visits"))
    for component in ("labs", "medicines"):
        events = events.unionByName(build.AHS_MORE[component](spark, tables_dir))
    history = _persist(spark, ecgs.join(history_features.code_history(ecgs, events), ["PATID", "ecg_time"]), "ecg-history")
    development = F.col("set_name") == study.SETS[0]
    vocabulary = _persist(spark, history_features.learned_vocabulary(history.filter(development), ecgs.filter(development)), "ecg-vocabulary")
    out = fs.fresh_dir(spark, "ecg-features")
    features = history.join(vocabulary.select("code"), "code", "left_semi")
    features.write.partitionBy("set_name").parquet(out)
    return spark.read.schema(features.schema).parquet(out).select("PATID", "ecg_id", "ecg_time", "set_name", "code", "n_days", "days_since_last")
