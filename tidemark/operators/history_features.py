"""Model features from what a subject's record held in the year before an ECG."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.exprs import fractional_days, minus_days
from tidemark.operators.temporal import day_number


def code_history(ecgs: DataFrame, events: DataFrame, days: int = 365) -> DataFrame:
    """``n_days`` and ``days_since_last`` of every code in the ``days`` before each ECG.

    ``ecgs`` has ``PATID, ecg_time``; ``events`` are event rows, of which those count
    with ``ecg_time - days <= time < ecg_time``.  Events are reduced to one row per
    subject, code and day first; its distinct times decide on the first and last day.
    """
    width = days + 1
    daily = (
        events.filter("code is not null and time is not null")
        .groupBy(F.col("subject_id").cast("bigint").alias("PATID"), "code", day_number(F.col("time")).alias("day"))
        .agg(F.collect_set("time").alias("times"), F.max("time").alias("latest"))
        .withColumn("bin", F.floor(F.col("day") / width))
    )
    asked = ecgs.select("PATID", "ecg_time").dropna().distinct().withColumn("ecg_day", day_number(F.col("ecg_time")))
    asked = asked.withColumn("from", minus_days(F.col("ecg_time"), days)).withColumn(
        "bin", F.explode(F.sequence(F.floor((F.col("ecg_day") - days) / width), F.floor(F.col("ecg_day") / width)))
    )
    near = asked.join(daily, ["PATID", "bin"]).filter(F.col("day").between(F.col("ecg_day") - days, F.col("ecg_day")))
    whole = (F.col("day") > F.col("ecg_day") - days) & (F.col("day") < F.col("ecg_day"))
    counting = F.filter("times", lambda t: (t >= F.col("from")) & (t < F.col("ecg_time")))
    seen = near.withColumn("latest", F.when(whole, F.col("latest")).otherwise(F.array_max(counting))).filter("latest is not null")
    found = seen.groupBy("PATID", "ecg_time", "code").agg(F.count(F.lit(1)).alias("n_days"), F.max("latest").alias("latest"))
    return found.select("PATID", "ecg_time", "code", "n_days", fractional_days(F.col("ecg_time"), F.col("latest")).alias("days_since_last"))


def learned_vocabulary(history: DataFrame, ecgs: DataFrame, percent: int = 1) -> DataFrame:
    """``code, n_subjects``: codes in the histories of at least ``percent`` of the
    subjects of ``ecgs``; ``history`` holds rows of these ECGs only."""
    subjects = ecgs.select("PATID").distinct().count()
    counts = history.groupBy("code").agg(F.count_distinct("PATID").alias("n_subjects"))
    return counts.filter(F.col("n_subjects") * 100 >= subjects * percent)
