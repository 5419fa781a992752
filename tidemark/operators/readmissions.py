"""The readmission study: what happened to patients with an ECG after they went home."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.exprs import minus_days, strip
from tidemark.operators.cohorts import code_set, disease_flags_for_version
from tidemark.operators.ordering import first_per_key
from tidemark.sources.tables import order_struct


def discharges(admissions: DataFrame, diagnoses: DataFrame, days: int = 30) -> DataFrame:
    """``subject_id, hadm_id, dischtime, readmitted, circulatory`` of every discharge alive.

    ``readmitted`` tells whether the subject came back within ``days`` after the discharge,
    ``circulatory`` whether with a circulatory diagnosis.  Discharges before the
    admission, or without a time, are left out.  Admissions and discharges stand in one order
    of time per subject, and each discharge looks ahead no further than ``days``.
    """
    stays = first_per_key(
        admissions.filter(F.col("hadm_id").isNotNull() & F.col("subject_id").isNotNull()), "hadm_id", order_struct(),
        ["subject_id", "admittime", "dischtime", "hospital_expire_flag"],
    )
    circulatory = disease_flags_for_version(F.upper(strip(F.col("icd_code"))), F.col("icd_version"))["circulatory"]
    coded = diagnoses.groupBy("hadm_id").agg(F.max(circulatory.cast("int")).alias("_circulatory"))
    stays = stays.join(coded, "hadm_id", "left")
    alive = (F.col("hospital_expire_flag") == 0) & (F.col("dischtime") >= F.col("admittime"))
    comes = F.struct(F.col("admittime").alias("at"), F.lit(1).alias("comes"), F.coalesce("_circulatory", F.lit(0)).alias("heart"))
    goes = F.when(alive, F.struct(F.col("dischtime").alias("at"), F.lit(0).alias("comes"), F.lit(0).alias("heart")))
    line = stays.select("subject_id", "hadm_id", F.inline(F.array_compact(F.array(comes, goes)))).filter("at is not null")
    ahead = f"partition by subject_id order by at range between interval '0 00:00:00.000001' day to second following and interval '{days} 00:00:00' day to second following"
    seen = line.select("*", *[F.expr(f"coalesce(max({c}) over ({ahead}), 0)").alias(name) for c, name in (("comes", "readmitted"), ("heart", "circulatory"))])
    return seen.filter("comes = 0").select("subject_id", "hadm_id", F.col("at").alias("dischtime"), "readmitted", "circulatory")


def readmission_study(records: DataFrame, flags: DataFrame, left: DataFrame, deaths: DataFrame) -> DataFrame:
    """One row per ECG study of an admission that the patient left alive.

    ``flags`` are the comorbidity flags of ``records``, ``left`` the discharges,
    ``deaths`` the subjects' ``death_time``.  Repeated rows change nothing.
    """
    studies = records.filter(F.col("study_id").isNotNull()).select(
        "study_id", "subject_id", F.col("hosp_hadm_id").alias("hadm_id"),
        code_set(F.col("ed_diag_ed"), F.col("hosp_diag_hosp"), F.col("all_diag_all")).alias("dx_codes"),
    ).dropDuplicates(["study_id"])
    history = flags.groupBy("study_id").agg(F.max("hx_circulatory").alias("has_history"))
    died = F.coalesce(minus_days(F.col("death_time"), 30) <= F.col("dischtime"), F.lit(False))
    rows = studies.join(left, ["subject_id", "hadm_id"]).join(history, "study_id").join(deaths.select("subject_id", "death_time"), "subject_id", "left")
    return rows.select(
        "subject_id", "study_id", "hadm_id", "dischtime", F.col("readmitted").alias("readmitted_30d"), F.col("circulatory").alias("circulatory_30d"),
        died.cast("int").alias("died_30d"), "has_history", "dx_codes",
    )
