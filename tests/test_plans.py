"""Physical plans of the jobs: no Cartesian product, no nested-loop join,
no row-at-a-time Python; Python in tasks only where buckets are hashed."""

import pytest

from tidemark.jobs import events

from test_reference_sql import JOBS

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")

PLANNED = dict(JOBS)
PLANNED.update({
    "examples_per_prefix": events.examples_per_prefix,
    "approx_subjects_per_component": events.approx_subjects_per_component,
    "assign_buckets": events.assign_buckets,
})


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(PLANNED))
def test_plan_shape(spark, tables, name):
    plan = physical(PLANNED[name](spark, tables))
    assert not [op for op in FORBIDDEN if op in plan]
    if name != "assign_buckets":
        assert "ArrowEvalPython" not in plan


def test_scans_are_pruned_and_filtered(spark, tables):
    from tidemark.jobs import extract

    plan = physical(extract.mimic_labs(spark, tables))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "comments" not in scan and "storetime" not in scan
    assert "IsNotNull(itemid)" in plan


PERSISTED = [
    "ecg_encounter_linkage", "mimic_ecg_lookback_flag", "ahs_ecg_lookback_flag", "episode_dx_history", "episode_proc_history",
    "mimic_death_table", "ahs_death_table", "ecg_study_table", "ecg_history_features",
]


@pytest.mark.parametrize("name", PERSISTED)
def test_plans_of_written_tables(spark, tables, name, monkeypatch):
    """What such a job returns only reads its files, so the plan is taken from before the write."""
    from tidemark.jobs import cohorts

    written = []

    def persist(session, df, label):
        written.append(physical(df))
        return df

    monkeypatch.setattr(cohorts, "_persist", persist)
    monkeypatch.setattr(cohorts.temporal, "linkage_coverage", lambda *tables: spark.range(0))
    getattr(cohorts, name)(spark, tables)
    assert written and all("Scan parquet" in plan for plan in written)
    assert not [op for op in (*FORBIDDEN, "ArrowEvalPython") if any(op in plan for plan in written)]
