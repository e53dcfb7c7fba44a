"""Every query with an SQL statement of its result must equal it, run by DuckDB, as a multiset."""

from __future__ import annotations

import pytest

from compare import diff, duck
from leaderwatch.plans import activity, checks, followup, org, reporting, streams

CASES = {
    "compliance_report": (reporting.compliance_report, reporting.COMPLIANCE_REPORT_SQL),
    "compliance_report_all_weeks": (reporting.compliance_report_all_weeks,
                                    reporting.COMPLIANCE_REPORT_ALL_WEEKS_SQL),
    "report_fanout_once": (reporting.report_fanout_once, reporting.REPORT_FANOUT_ONCE_SQL),
    "report_fanout_groups": (reporting.report_fanout_groups, reporting.REPORT_FANOUT_GROUPS_SQL),
    "normalize_roster": (reporting.normalize_roster, reporting.NORMALIZE_ROSTER_SQL),
    "roster_quarantine": (reporting.roster_quarantine, reporting.ROSTER_QUARANTINE_SQL),
    "latest_pulls": (reporting.latest_pulls, reporting.LATEST_PULLS_SQL),
    "export_manifest_scan": (reporting.export_manifest_scan, reporting.EXPORT_MANIFEST_SCAN_SQL),
    "run_periods": (reporting.run_periods, reporting.RUN_PERIODS_SQL),
    "leader_target_attributes": (reporting.leader_target_attributes,
                                 reporting.LEADER_TARGET_ATTRIBUTES_SQL),
    "leaders_missing_dimensions": (reporting.leaders_missing_dimensions,
                                   reporting.LEADERS_MISSING_DIMENSIONS_SQL),
    "target_conflicts": (reporting.target_conflicts, reporting.TARGET_CONFLICTS_SQL),
    "curate_observations": (activity.curate_observations, activity.CURATE_OBSERVATIONS_SQL),
    "duplicate_observation_rows": (activity.duplicate_observation_rows,
                                   activity.DUPLICATE_OBSERVATION_ROWS_SQL),
    "observer_weekly_counts": (activity.observer_weekly_counts,
                               activity.OBSERVER_WEEKLY_COUNTS_SQL),
    "top_observers_per_week": (activity.top_observers_per_week,
                               activity.TOP_OBSERVERS_PER_WEEK_SQL),
    "site_risk_summary": (activity.site_risk_summary, activity.SITE_RISK_SUMMARY_SQL),
    "answer_breakdown": (activity.answer_breakdown, activity.ANSWER_BREAKDOWN_SQL),
    "observer_feed_mix": (activity.observer_feed_mix, activity.OBSERVER_FEED_MIX_SQL),
    "feed_window_counts": (activity.feed_window_counts, activity.FEED_WINDOW_COUNTS_SQL),
    "observation_target_gap": (activity.observation_target_gap,
                               activity.OBSERVATION_TARGET_GAP_SQL),
    "unmatched_observers": (activity.unmatched_observers, activity.UNMATCHED_OBSERVERS_SQL),
    "noncompliance_streaks": (followup.noncompliance_streaks, followup.NONCOMPLIANCE_STREAKS_SQL),
    "worker_observation_gaps": (followup.worker_observation_gaps, followup.WORKER_OBSERVATION_GAPS_SQL),
    "reused_comments": (followup.reused_comments, followup.REUSED_COMMENTS_SQL),
    "late_observations": (activity.late_observations, activity.LATE_OBSERVATIONS_SQL),
    "pull_row_counts": (activity.pull_row_counts, activity.PULL_ROW_COUNTS_SQL),
    "observation_quarantine": (activity.observation_quarantine,
                               activity.OBSERVATION_QUARANTINE_SQL),
    "observation_week_labels": (activity.observation_week_labels,
                                activity.OBSERVATION_WEEK_LABELS_SQL),
    "observation_volume_anomalies": (activity.observation_volume_anomalies,
                                     activity.OBSERVATION_VOLUME_ANOMALIES_SQL),
    "source_file_consistency": (activity.source_file_consistency,
                                activity.SOURCE_FILE_CONSISTENCY_SQL),
    "flag_duplicate_names": (org.flag_duplicate_names, org.FLAG_DUPLICATE_NAMES_SQL),
    "disambiguate_org_names": (org.disambiguate_org_names, org.DISAMBIGUATE_ORG_NAMES_SQL),
    "name_suffix_collisions": (org.name_suffix_collisions, org.NAME_SUFFIX_COLLISIONS_SQL),
    "title_case_names": (org.title_case_names, org.TITLE_CASE_NAMES_SQL),
    "disambiguate_adjacent_names": (org.disambiguate_adjacent_names,
                                    org.DISAMBIGUATE_ADJACENT_NAMES_SQL),
    "direct_supervisor_names": (org.direct_supervisor_names, org.DIRECT_SUPERVISOR_NAMES_SQL),
    "flatten_org_hierarchy": (org.flatten_org_hierarchy, org.FLATTEN_ORG_HIERARCHY_SQL),
    "org_name_lookup": (org.org_name_lookup, org.ORG_NAME_LOOKUP_SQL),
    "org_lookup_conflicts": (org.org_lookup_conflicts, org.ORG_LOOKUP_CONFLICTS_SQL),
    "supervisor_span_of_control": (org.supervisor_span_of_control,
                                   org.SUPERVISOR_SPAN_OF_CONTROL_SQL),
    "org_depth_check": (org.org_depth_check, org.ORG_DEPTH_CHECK_SQL),
    "org_subtree_activity": (org.org_subtree_activity, org.ORG_SUBTREE_ACTIVITY_SQL),
    "compliance_by_org_branch": (org.compliance_by_org_branch, org.COMPLIANCE_BY_ORG_BRANCH_SQL),
    "suggest_org_links": (org.suggest_org_links, org.SUGGEST_ORG_LINKS_SQL),
    "org_name_sheet_check": (org.org_name_sheet_check, org.ORG_NAME_SHEET_CHECK_SQL),
    "build_linked_org_table": (org.build_linked_org_table, org.BUILD_LINKED_ORG_TABLE_SQL),
    "attribute_observations": (followup.attribute_observations, followup.ATTRIBUTE_OBSERVATIONS_SQL),
    "requirement_follow_up": (followup.requirement_follow_up, followup.REQUIREMENT_FOLLOW_UP_SQL),
    "late_entry_sittings": (followup.late_entry_sittings, followup.LATE_ENTRY_SITTINGS_SQL),
    "plan_next_observations": (followup.plan_next_observations, followup.PLAN_NEXT_OBSERVATIONS_SQL),
    "week_restatements": (followup.week_restatements, followup.WEEK_RESTATEMENTS_SQL),
    "pull_completeness": (activity.pull_completeness, activity.PULL_COMPLETENESS_SQL),
    "latest_history_record": (checks.latest_history_record, checks.LATEST_HISTORY_RECORD_SQL),
    "history_drift_series": (checks.history_drift_series, checks.HISTORY_DRIFT_SERIES_SQL),
    "roster_drift_check": (checks.roster_drift_check, checks.ROSTER_DRIFT_CHECK_SQL),
    "published_week_over_week": (checks.published_week_over_week,
                                 checks.PUBLISHED_WEEK_OVER_WEEK_SQL),
    "compliance_by_director": (checks.compliance_by_director, checks.COMPLIANCE_BY_DIRECTOR_SQL),
    "roster_pull_outer_diff": (checks.roster_pull_outer_diff, checks.ROSTER_PULL_OUTER_DIFF_SQL),
    "roster_pull_singletons": (checks.roster_pull_singletons, checks.ROSTER_PULL_SINGLETONS_SQL),
    "roster_pull_cell_diff": (checks.roster_pull_cell_diff, checks.ROSTER_PULL_CELL_DIFF_SQL),
    "roster_pull_reconcile": (checks.roster_pull_reconcile, checks.ROSTER_PULL_RECONCILE_SQL),
    "schema_column_diff": (checks.schema_column_diff, checks.SCHEMA_COLUMN_DIFF_SQL),
    "leader_dimension_upsert": (checks.leader_dimension_upsert,
                                checks.LEADER_DIMENSION_UPSERT_SQL),
    "leader_attribute_history": (checks.leader_attribute_history,
                                 checks.LEADER_ATTRIBUTE_HISTORY_SQL),
    "tables_equal_check": (checks.tables_equal_check, checks.TABLES_EQUAL_CHECK_SQL),
    "publish_replace_weeks": (checks.publish_replace_weeks, checks.PUBLISH_REPLACE_WEEKS_SQL),
    "publish_audit": (checks.publish_audit, checks.PUBLISH_AUDIT_SQL),
    "reconcile_published_report": (checks.reconcile_published_report,
                                   checks.RECONCILE_PUBLISHED_REPORT_SQL),
    "roster_history_append": (checks.roster_history_append, checks.ROSTER_HISTORY_APPEND_SQL),
    "refresh_stream": (streams.refresh_stream, streams.REFRESH_STREAM_SQL),
    "observer_weekly_counts_stream": (streams.observer_weekly_counts_stream,
                                      streams.OBSERVER_WEEKLY_COUNTS_STREAM_SQL),
}


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_its_sql_statement(spark, folders, name, folder_name):
    folder = folders[folder_name]
    job, sql = CASES[name]
    got, want, only_got, only_want = diff(job(spark, folder), duck(folder), sql)
    assert (only_got, only_want) == ([], []), f"{got} rows vs {want}"
    assert got == want
