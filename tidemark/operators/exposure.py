"""What a subject was exposed to around a time: drug supply and latest lab results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.exprs import clean_text, minus_days, nan_to_null, unwrap_id


def drug_exposure_periods(dispenses: DataFrame) -> DataFrame:
    """Dispenses of a drug class merged into periods without an uncovered day.

    A dispense covers its whole days of supply from its date on.  Supplies that
    overlap or adjoin form one period; what an early refill leaves over is not
    carried forward.  ``n_dispenses`` counts rows, repeated ones too.
    """
    days = F.floor(nan_to_null(F.col("DSPN_DAY_SUPPLY_QTY").cast("double"))).cast("int")
    supply = dispenses.select(
        "PATID", clean_text(F.col("SUPP_DRUG_ATC_CODE")).alias("atc_code"), F.to_date("DSPN_DATE").alias("first"), days.alias("days")
    ).filter("PATID is not null and atc_code is not null and first is not null and days >= 1")
    # Refills on one day count together, which bounds a subject's rows by its days.
    daily = supply.groupBy("PATID", "atc_code", "first").agg(
        F.max(F.date_add("first", F.col("days") - 1)).alias("last"), F.count(F.lit(1)).alias("n")
    )
    order = Window.partitionBy("PATID", "atc_code").orderBy("first")
    covered = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(covered.isNull() | (F.col("first") > F.date_add(covered, 1)), 1).otherwise(0)
    periods = daily.withColumn("starts", starts).withColumn("period", F.sum("starts").over(order))
    merged = periods.groupBy("PATID", "atc_code", "period").agg(
        F.min("first").alias("start_date"), F.max("last").alias("end_date"), F.sum("n").alias("n_dispenses")
    )
    length = (F.date_diff("end_date", "start_date") + 1).cast("bigint")
    return merged.select("PATID", "atc_code", "start_date", "end_date", length.alias("covered_days"), "n_dispenses")


def latest_labs(ecg: DataFrame, labs: DataFrame, days: int = 365) -> DataFrame:
    """Per tracing and lab code, the subject's latest numeric result before it.

    ``labs`` are lab events.  Results and tracings of a subject and code are put
    in order of time and the latest result is carried along, so nobody's
    tracings meet all their results.  Of several results at one time the one with
    the largest ``provenance_id`` counts.
    """
    tracings = ecg.select("PATID", unwrap_id(F.col("ecgId")).alias("ecg_id"), F.col("dateAcquired").alias("at")).dropna().distinct()
    results = labs.filter("value_num is not null and time is not null").select(
        F.col("subject_id").cast("bigint").alias("PATID"), "code", F.col("time").alias("at"),
        F.struct(
            F.col("time").alias("lab_time"), F.col("provenance_id").cast("bigint").alias("id"),
            F.col("value_num").cast("double").alias("value_num"), "comparator", "unit",
        ).alias("result"),
    )
    asked = tracings.join(results.select("PATID", "code").distinct(), "PATID")
    merged = results.unionByName(asked, allowMissingColumns=True)
    # Tracings come first at equal times: a result at the tracing's own time is too late.
    order = Window.partitionBy("PATID", "code").orderBy("at", F.col("result").isNotNull()).rowsBetween(Window.unboundedPreceding, -1)
    latest = merged.withColumn("latest", F.max("result").over(order)).filter("ecg_id is not null")
    return latest.filter(F.col("latest.lab_time") >= minus_days(F.col("at"), days)).select(
        "PATID", "ecg_id", F.col("at").alias("ecg_time"), "code", "latest.lab_time", "latest.value_num", "latest.comparator", "latest.unit"
    )
