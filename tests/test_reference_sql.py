"""Whole-table jobs compared with independent DuckDB statements, on a
regular scale and on the small tables full of nulls, repeats and odd keys."""

import os

import pytest

from tidemark.jobs import codebooks, cohorts, events, extract
from tidemark.jobs.sql import names, statement

from compare import assert_same, duckdb_frame

JOBS = {
    "mimic_admissions": extract.mimic_admissions,
    "mimic_ed_stays": extract.mimic_ed_stays,
    "mimic_labs": extract.mimic_labs,
    "mimic_medications": extract.mimic_medications,
    "mimic_hosp_diagnoses": extract.mimic_hosp_diagnoses,
    "mimic_ecgs": extract.mimic_ecgs,
    "mimic_demographics": extract.mimic_demographics,
    "mimic_event_build": events.mimic_event_build,
    "event_summary": events.event_summary,
    "select_events": events.select_events,
    "cohort_filter": events.cohort_filter,
    "limit_subjects": events.limit_subjects,
    "timeline_order": events.timeline_order,
    "mimic_ecg_lookback_flag": cohorts.mimic_ecg_lookback_flag,
    "ecg_comorbidity_flags": cohorts.ecg_comorbidity_flags,
    "disease_prevalence": cohorts.disease_prevalence,
    "ndc11_format": extract.ndc11_format,
    "lab_value_profile": extract.lab_value_profile,
    "admission_interval_audit": extract.admission_interval_audit,
    "ahs_ed_visits": extract.ahs_ed_visits,
    "ahs_diagnoses": extract.ahs_diagnoses,
    "ahs_procedures": extract.ahs_procedures,
    "ahs_ecgs": extract.ahs_ecgs,
    "ed_visit_details": extract.ed_visit_details,
    "ed_stay_details": extract.ed_stay_details,
    "ahs_ecg_lookback_flag": cohorts.ahs_ecg_lookback_flag,
    "compare_sources": events.compare_sources,
    "examples_per_prefix": events.examples_per_prefix,
    "top_values": events.top_values,
    "top_code_prefixes": events.top_code_prefixes,
    "patient_timeline": events.patient_timeline,
    "validate_dataset": events.validate_dataset,
    "code_vocabulary": codebooks.code_vocabulary,
    "mimic_codebook_load": codebooks.mimic_codebook_load,
    "codebook_from_table": codebooks.codebook_from_table,
    "describe_codes": codebooks.describe_codes,
    "missing_codes": codebooks.missing_codes,
    "code_exists": codebooks.code_exists,
    "merge_codebooks": codebooks.merge_codebooks,
    "search_codebook": codebooks.search_codebook,
    "codebook_export": codebooks.codebook_export,
    "describe_routed": codebooks.describe_routed,
    "lookup_coverage": codebooks.lookup_coverage,
    "profile_codebook": codebooks.profile_codebook,
    "mimic_death_table": cohorts.mimic_death_table,
    "death_time_disagreements": cohorts.death_time_disagreements,
    "subject_universe": cohorts.subject_universe,
    "ahs_death_table": cohorts.ahs_death_table,
    "death_audit": cohorts.death_audit,
    "ahs_censor": cohorts.ahs_censor,
    "death_horizon_labels": cohorts.death_horizon_labels,
    "label_distribution": cohorts.label_distribution,
    "first_ecg_per_subject": cohorts.first_ecg_per_subject,
    "patient_split_by_fold": cohorts.patient_split_by_fold,
    "ecg_encounter_linkage": cohorts.ecg_encounter_linkage,
    "linkage_coverage": cohorts.linkage_coverage,
    "anchor_time": cohorts.anchor_time,
    "interval_audit": cohorts.interval_audit,
    "key_audit": cohorts.key_audit,
    "episode_dx_history": cohorts.episode_dx_history,
    "episode_proc_history": cohorts.episode_proc_history,
    "history_stats": cohorts.history_stats,
    "ecg_history_flag": cohorts.ecg_history_flag,
    "link_nearest_encounter": cohorts.link_nearest_encounter,
    "ecg_study_table": cohorts.ecg_study_table,
    "study_characteristics": cohorts.study_characteristics,
}


def test_every_statement_has_a_job():
    helpers = {"death_horizon_labels_all", "ahs_event_times"}
    assert set(names()) - helpers <= set(JOBS)


NUMERIC = ("value_num", "time_diff_days", "share", "fan_out", "share_with_codes", "mean_codes", "pct", "hit_rate", "min_value", "max_value", "age", "mean_age", "sd_age",
           "pct_female", "pct_history", "pct_death_30d", "pct_death_365d")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    if name not in names():
        pytest.skip("no reference statement")
    tables = os.path.join(data_root, folder)
    ref = duckdb_frame(tables, statement(name))
    got = JOBS[name](spark, tables)
    assert_same(got, ref, numeric=NUMERIC)
