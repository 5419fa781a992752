"""Per-component extraction jobs over a folder of raw Parquet tables.

Each job takes ``(spark, tables_dir)`` and returns the event rows of one
component of one source, as the full builds produce them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import ahs, exposure, mimic
from tidemark.operators.codes import codebook_from_versioned
from tidemark.plans import build
from tidemark.sources.tables import load


def mimic_admissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mimic.mimic_admissions(load(spark, tables_dir, "admissions"))


def mimic_ed_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mimic.mimic_ed_stays(load(spark, tables_dir, "edstays"))


def diagnosis_codebook(spark: SparkSession, tables_dir: str) -> DataFrame:
    return codebook_from_versioned(load(spark, tables_dir, "icd_dictionary", with_order=True))


def mimic_hosp_diagnoses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build.MIMIC_COMPONENTS["diagnosis"](spark, tables_dir)


def mimic_labs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mimic.mimic_labs(load(spark, tables_dir, "labevents"))


def mimic_medications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mimic.mimic_medications(load(spark, tables_dir, "prescriptions"))


def mimic_ecgs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mimic.mimic_ecgs(load(spark, tables_dir, "ecg_records", with_order=True))


def mimic_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mimic.mimic_demographics(load(spark, tables_dir, "patients", with_order=True))


def ed_stay_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mimic.ed_stay_details(load(spark, tables_dir, "edstays", with_order=True))


def admission_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admission events of both sources with the encounter class."""
    m = mimic.mimic_admissions(load(spark, tables_dir, "admissions"), with_class=True)
    a = ahs.ahs_admissions(load(spark, tables_dir, "dad"), with_class=True)
    return m.unionByName(a)


def ahs_admissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ahs.ahs_admissions(load(spark, tables_dir, "dad"))


def ahs_ed_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ahs.ahs_ed_visits(load(spark, tables_dir, "ed_visits"))


def ahs_diagnoses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ahs.ahs_diagnoses(load(spark, tables_dir, "dad"), load(spark, tables_dir, "ed_visits"))


def ahs_procedures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ahs.ahs_procedures(load(spark, tables_dir, "dad"))


def ahs_ecgs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ahs.ahs_ecgs(load(spark, tables_dir, "ecg", with_order=True))


def ed_visit_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ahs.ed_visit_details(load(spark, tables_dir, "ed_visits", with_order=True))


def ndc11_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct stored product code with its 11-digit 5-4-2 form."""
    from pyspark.sql import functions as F

    from tidemark.functions.exprs import ndc11

    ndc = load(spark, tables_dir, "prescriptions").select("ndc").filter(F.col("ndc").isNotNull()).distinct()
    return ndc.select("ndc", ndc11(F.col("ndc")).alias("ndc11"))


def lab_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each lab code's results parsed into values, comparators and units."""
    from tidemark.operators.audit import lab_value_profile as profile

    return profile(mimic_labs(spark, tables_dir))


def admission_interval_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inverted, missing and repeated admission times and death times."""
    from tidemark.operators.audit import admission_interval_audit as audit

    return audit(load(spark, tables_dir, "admissions"))


def ahs_labs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AHS lab results as lab events, local test codes mapped to standard ones."""
    return build.AHS_MORE["labs"](spark, tables_dir)


def ahs_medications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pharmacy dispenses as events coded by drug class."""
    return build.AHS_MORE["medicines"](spark, tables_dir)


def ahs_ecg_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One event per tracing and measurement, with fixed units."""
    return build.AHS_MORE["measurements"](spark, tables_dir)


def ahs_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A birth event and a timeless sex event per AHS subject."""
    return build.AHS_MORE["demographics"](spark, tables_dir)


def codebook_fixed_width(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both code lists that come as fixed-width text, one vocabulary each."""
    return build.ahs_codebooks(spark, tables_dir)


def drug_exposure_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuous periods of supply per subject and drug class."""
    return exposure.drug_exposure_periods(load(spark, tables_dir, "dispenses"))


def labs_at_ecg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest result of every lab test in the year before each ECG."""
    return exposure.latest_labs(load(spark, tables_dir, "ecg"), ahs_labs(spark, tables_dir))
