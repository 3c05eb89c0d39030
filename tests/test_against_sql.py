"""Each job equals its reference SQL on the sample tables and on the dirty copy."""

import pytest

from crmlake.plans import jobs, sql_checks
from tests.helpers import duckdb_rows, spark_rows

JOBS = {
    "stg_users": jobs.build_stg_users,
    "stg_activities": jobs.build_stg_activities,
    "stg_activity_types": jobs.build_stg_activity_types,
    "stg_deal_changes": jobs.build_stg_deal_changes,
    "stg_stages": jobs.build_stg_stages,
    "stg_fields": jobs.build_stg_fields,
    "dim_activity_types": jobs.build_dim_activity_types,
    "dim_fields": jobs.build_dim_fields,
    "dim_lost_reasons": jobs.build_dim_lost_reasons,
    "dim_stages": jobs.build_dim_stages,
    "dim_users": jobs.build_dim_users,
    "dim_deal_history": jobs.build_dim_deal_history,
    "dense_deal_history": jobs.build_dense_deal_history,
    "deal_field_history": jobs.build_deal_field_history,
    "deal_state_as_of": jobs.build_deal_state_as_of,
    "fact_activities": jobs.build_fact_activities,
    "fact_activities_strict": jobs.build_fact_activities_strict,
    "fact_deals": jobs.build_fact_deals,
    "fact_deals_strict": jobs.build_fact_deals_strict,
    "duplicate_activity_ids": jobs.report_duplicate_activity_ids,
    "quality_violations": jobs.report_quality_violations,
    "field_change_frequency": jobs.report_field_change_frequency,
    "unknown_field_keys": jobs.report_unknown_field_keys,
    "orphan_activity_deals": jobs.report_orphan_activity_deals,
    "backdated_deal_creation": jobs.report_backdated_deal_creation,
    "top_active_users": jobs.report_top_active_users,
    "activity_daily_by_user": jobs.report_activity_daily_by_user,
    "stage_transitions": jobs.report_stage_transitions,
    "deal_stage_funnel": jobs.report_deal_stage_funnel,
    "latest_deal_values": jobs.report_latest_deal_values,
    "normalize_timestamps": jobs.report_normalize_timestamps,
    "readable_audit_log": jobs.report_readable_audit_log,
    "open_value_movements": jobs.report_open_value_movements,
    "deal_outcomes": jobs.report_deal_outcomes,
    "stale_open_deals": jobs.report_stale_open_deals,
    "open_value_by_stage": jobs.report_open_value_by_stage,
    "user_email_changes": jobs.report_user_email_changes,
    "stage_regressions": jobs.report_stage_regressions,
    "owner_workload": jobs.report_owner_workload,
    "deals_by_channel": jobs.report_deals_by_channel,
    "stage_dwell_time": jobs.report_stage_dwell_time,
    "owner_win_rates": jobs.report_owner_win_rates,
    "lost_reason_summary": jobs.report_lost_reason_summary,
    "open_deals_daily_snapshot": jobs.report_open_deals_daily_snapshot,
    "activities_by_deal_stage": jobs.report_activities_by_deal_stage,
    "weekly_closed_deals": jobs.report_weekly_closed_deals,
}


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(sql_checks.QUERIES))
def test_job_matches_sql(spark, data_dir, sample, name):
    folder = f"{data_dir}/{sample}"
    cols, expected = duckdb_rows(folder, sql_checks.QUERIES[name])
    got = JOBS[name](spark, folder)
    assert got.columns == cols
    assert spark_rows(got) == expected
