"""Plan checks: no Python on executors, no cartesian products, filters reach the scan."""

from __future__ import annotations

import pytest

from leaderwatch.plans import activity, checks, org, reporting

JOBS = [reporting.compliance_report, reporting.latest_pulls, reporting.leaders_missing_dimensions,
        activity.observer_weekly_counts, activity.top_observers_per_week,
        activity.unmatched_observers, activity.late_observations, activity.pull_completeness,
        activity.distinct_workers_per_observer_approx, org.disambiguate_adjacent_names,
        org.flatten_org_hierarchy, checks.roster_pull_reconcile,
        checks.reconcile_published_report, checks.compliance_by_director]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_stays_in_the_jvm_without_cartesian_products(spark, folders, job):
    text = plan_text(job(spark, folders["sf0.001"]))
    for op in FORBIDDEN:
        assert op not in text, f"{job.__name__} plans {op}"


def test_run_filter_reaches_the_manifest_scan(spark, folders):
    text = plan_text(reporting.compliance_report(spark, folders["sf0.001"], run_id=20240015))
    pulls = [line for line in text.splitlines() if "export_pulls.parquet" in line]
    assert pulls and all("EqualTo(run_id,20240015)" in line for line in pulls)


def test_report_scans_only_needed_observation_columns(spark, folders):
    text = plan_text(reporting.compliance_report(spark, folders["sf0.001"]))
    obs_scans = [line for line in text.splitlines() if "observations.parquet" in line]
    assert obs_scans
    for line in obs_scans:
        schema = line.split("ReadSchema:")[1] if "ReadSchema:" in line else line
        assert "comments" not in schema and "answers" not in schema


def test_counting_jobs_leave_wide_columns_unread(spark, folders, tmp_path):
    text = plan_text(activity.observer_weekly_counts(spark, folders["sf0.001"]))
    assert "observer_employee_id" in text and "answers" not in text and "comments" not in text
    stored = str(tmp_path / "curated")
    activity.curate_observations(spark, folders["sf0.001"], stored)
    job = activity.feed_window_counts(spark, folders["sf0.001"], curated=stored)
    assert "GreaterThanOrEqual(observed_at" in plan_text(job) and "answers" not in plan_text(job)
    landed = activity.feed_window_counts(spark, folders["sf0.001"])
    assert sorted(job.collect(), key=str) == sorted(landed.collect(), key=str)


def test_one_run_reads_its_part_of_the_roster_only(spark, folders):
    for job in (checks.roster_drift_check, checks.roster_history_append):
        plan = plan_text(job(spark, folders["sf0.001"]))
        if "roster_export.parquet" in plan:
            assert "GreaterThanOrEqual(pull_id" in plan
