"""The mortality study: one row per assigned ECG, and what the study population looks like."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.exprs import fractional_days, unwrap_id
from tidemark.operators.cohorts import CENSOR_DATE, death_within

SETS = ("Development set", "Holdout set", "Full Data sets", "First ecg per patient")


def study_rows(ecg: DataFrame, sets: DataFrame) -> DataFrame:
    """``PATID, ecg_id, ecg_time, set_name, first_ecg`` of every assigned tracing.

    ``sets`` holds ``set_name, ecg_id`` with the sets ``holdout`` and ``full``.
    The first ECG of a subject is the earliest one of the holdout set, ties to
    the smaller id.
    """
    assigned = sets.filter("set_name in ('holdout', 'full') and ecg_id is not null").groupBy("ecg_id").agg(
        F.bool_or(F.col("set_name") == "holdout").alias("_holdout")
    )
    rows = (
        ecg.select("PATID", unwrap_id(F.col("ecgId")).alias("ecg_id"), F.col("dateAcquired").alias("ecg_time"))
        .dropna().distinct().join(assigned, "ecg_id")
    )
    first = rows.filter("_holdout").groupBy("PATID").agg(F.min_by("ecg_id", F.struct("ecg_time", "ecg_id")).alias("ecg_id"))
    first = first.select("ecg_id", F.lit(True).alias("_first")).distinct()
    return rows.join(first, "ecg_id", "left").select(
        "PATID", "ecg_id", "ecg_time", F.when(F.col("_holdout"), SETS[1]).otherwise(SETS[0]).alias("set_name"),
        F.coalesce("_first", F.lit(False)).alias("first_ecg"),
    )


def with_outcomes(rows: DataFrame, demographics: DataFrame, deaths: DataFrame) -> DataFrame:
    """``rows`` with age in years, sex and death within 30 and 365 days.

    ``demographics`` are the birth and sex events of the subjects, ``deaths``
    their resolved death dates.  What isn't known of a subject is null.
    """
    kind = F.col("event_type")
    people = demographics.groupBy(F.col("subject_id").cast("bigint").alias("PATID")).agg(
        F.min(F.when(kind == "demographics.birth", F.col("time"))).alias("_birth"),
        F.min(F.when(kind == "demographics.sex", F.substring_index("code", "//", -1))).alias("sex"),
    )
    end = F.coalesce("death_date", F.lit(CENSOR_DATE).cast("timestamp_ntz"))
    label = lambda days: death_within(days, F.col("ecg_time"), end, F.col("death_date").isNotNull()).alias(f"death_{days}d")
    return rows.join(people, "PATID", "left").join(deaths.select("PATID", "death_date"), "PATID", "left").select(
        *rows.columns, (fractional_days(F.col("ecg_time"), F.col("_birth")) / 365.25).alias("age"), "sex", label(30), label(365)
    )


def study_characteristics(study: DataFrame) -> DataFrame:
    """Size, age, sex, history and deaths of each record set, one row per set.

    Percentages run from 0 to 100 over the rows where the value is known; with
    none they are null, and so are mean and deviation.
    """
    percent = lambda hit: (100 * F.avg(hit.cast("double")))
    member = F.array_compact(F.array("set_name", F.lit(SETS[2]), F.when(F.col("first_ecg"), SETS[3])))
    found = study.withColumn("set_name", F.explode(member)).groupBy("set_name").agg(
        F.count(F.lit(1)).alias("n_ecgs"), F.count_distinct("PATID").alias("n_subjects"),
        F.avg("age").alias("mean_age"), F.stddev_samp("age").alias("sd_age"),
        percent(F.col("sex") == "F").alias("pct_female"), percent(F.col("has_EHR_1yr_lookback")).alias("pct_history"),
        *[c for d in (30, 365) for c in (F.count(f"death_{d}d").alias(f"n_labelled_{d}d"), percent(F.col(f"death_{d}d")).alias(f"pct_death_{d}d"))],
    )
    every = study.sparkSession.createDataFrame([(s,) for s in SETS], "set_name string")
    counts = [c for c in found.columns if c.startswith("n_")]
    return every.join(found, "set_name", "left").fillna(0, counts)
