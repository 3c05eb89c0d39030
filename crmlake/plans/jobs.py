"""Runnable jobs over a folder of raw CRM tables.

Each job takes a SparkSession and the folder holding the raw tables
(``activity.parquet``, ``deal_changes.parquet``, ``users.parquet``,
``activity_types.parquet``, ``stages.parquet``, ``fields.parquet``) and returns its
result as a DataFrame.  Jobs that build a warehouse table write it to a fresh run
folder below the warehouse root (see ``crmlake.session``) and return the stored table.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.operators.graph import connected_components
from crmlake.plans import audit, deal_analysis, history, marts, models, quality, reports, sales_reports, staging
from crmlake.plans.sales_reports import LOG_END
from crmlake.plans.warehouse import Warehouse
from crmlake.session import write_table
from crmlake.sources.raw import as_raw

# Default moment for the point-in-time deal state.
STATE_AS_OF = datetime(2026, 1, 1)


def _wh(spark: SparkSession, folder: str, job: str) -> Warehouse:
    return Warehouse.for_job(spark, folder, job)


# staging tables ---------------------------------------------------------------


def build_stg_users(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder, "stg_users")
    return wh.store("stg_users", wh.stg_users)


def build_stg_activities(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder, "stg_activities")
    return wh.store("stg_activities", wh.stg_activities)


def build_stg_activity_types(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder, "stg_activity_types")
    return wh.store("stg_activity_types", wh.stg_activity_types)


def build_stg_deal_changes(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder, "stg_deal_changes")
    return wh.store("stg_deal_changes", wh.stg_deal_changes)


def build_stg_stages(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder, "stg_stages")
    return wh.store("stg_stages", wh.stg_stages)


def build_stg_fields(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder, "stg_fields")
    return wh.store("stg_fields", wh.stg_fields)


# dimensions and facts ---------------------------------------------------------


def build_dim_activity_types(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder, "dim_activity_types")
    return wh.store("dim_activity_types", wh.dim_activity_types())


def build_dim_fields(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder, "dim_fields")
    return wh.store("dim_fields", wh.dim_fields())


def build_dim_lost_reasons(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder, "dim_lost_reasons")
    return wh.store("dim_lost_reasons", wh.dim_lost_reasons())


def build_dim_stages(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder, "dim_stages")
    return wh.store("dim_stages", wh.dim_stages())


def build_dim_users(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder, "dim_users").dim_users()


def build_dim_deal_history(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder, "dim_deal_history").dim_deal_history()


def build_dense_deal_history(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder, "dense_deal_history")
    return wh.store("dense_deal_history", wh.dense_deal_history())


def build_deal_field_history(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder, "deal_field_history")
    return wh.store("deal_field_history", history.deal_field_history(wh.stg_deal_changes))


def build_deal_state_as_of(spark: SparkSession, folder: str, as_of: datetime = STATE_AS_OF) -> DataFrame:
    wh = _wh(spark, folder, "deal_state_as_of")
    return history.deal_state_as_of(wh.dense_deal_history(), as_of)


def build_fact_activities(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder, "fact_activities")
    wh.stg_activities = wh.store("stg_activities", wh.stg_activities)
    return wh.store("fact_activities", marts.sorted_fact_activities(wh.fact_activities()))


def build_fact_activities_strict(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder, "fact_activities_strict")
    wh.stg_activities = wh.store("stg_activities", wh.stg_activities)
    return wh.store(
        "fact_activities_strict", marts.sorted_fact_activities(wh.fact_activities("strict"))
    )


def build_fact_deals(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder, "fact_deals")
    return wh.store("fact_deals", wh.fact_deals())


def build_fact_deals_strict(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder, "fact_deals_strict")
    return wh.store("fact_deals_strict", wh.fact_deals("strict"))


# checks -----------------------------------------------------------------------


def report_quality_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quality_violations(_wh(spark, folder, "quality_violations").store_staging())


def report_quality(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder, "quality_report")
    return wh.store("quality_report", quality.quality_report(wh.store_staging()))


def report_duplicate_activity_ids(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_activity_ids(_wh(spark, folder, "duplicate_activity_ids").stg_activities)


def validate_activity_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write clean raw activity rows and a quarantine; return the quarantine."""
    wh = _wh(spark, folder, "validate_activity_rows")
    tagged = wh.store("activity_checked", quality.activity_rule_breaks(wh.raw("activity"), wh.raw("users")))
    clean = tagged.where(F.size("reasons") == 0).drop("reasons")
    write_table(clean, f"{wh.out_dir}/activity_clean")
    quarantine = tagged.where(F.size("reasons") > 0).select(
        *[c for c in tagged.columns if c != "reasons"], F.explode("reasons").alias("reason")
    )
    return write_table(quarantine, f"{wh.out_dir}/activity_quarantine")


def report_normalize_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder, "normalize_timestamps")
    return quality.normalize_timestamps(wh.raw("activity"), wh.raw("deal_changes"), wh.raw("users"))


def report_history_integrity(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder, "history_integrity_report")
    return reports.history_integrity_report(wh.dim_users(), wh.dim_deal_history())


# reports ----------------------------------------------------------------------


def report_deal_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return sales_reports.deal_outcomes(_wh(spark, folder, "deal_outcomes"))


def report_stale_open_deals(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder, "stale_open_deals")
    return reports.stale_open_deals(wh.deal_outcomes(), wh.stg_activities, LOG_END)


def report_latest_deal_values(spark: SparkSession, folder: str) -> DataFrame:
    return reports.latest_deal_values(_wh(spark, folder, "latest_deal_values").stg_deal_changes)


def report_open_value_by_stage(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder, "open_value_by_stage")
    return reports.open_value_by_stage(wh.deal_outcomes(), reports.latest_deal_values(wh.stg_deal_changes))


def report_user_email_changes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.user_email_changes(_wh(spark, folder, "user_email_changes").dim_users())


def report_field_change_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return reports.field_change_frequency(_wh(spark, folder, "field_change_frequency").stg_deal_changes)


def report_unknown_field_keys(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder, "unknown_field_keys")
    return reports.unknown_field_keys(wh.stg_deal_changes, wh.dim_fields())


def report_orphan_activity_deals(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder, "orphan_activity_deals")
    return reports.orphan_activity_deals(wh.stg_activities, wh.stg_deal_changes)


def report_backdated_deal_creation(spark: SparkSession, folder: str) -> DataFrame:
    return reports.backdated_deal_creation(_wh(spark, folder, "backdated_deal_creation").dim_deal_history())


def report_owner_workload(spark: SparkSession, folder: str) -> DataFrame:
    return sales_reports.owner_workload(_wh(spark, folder, "owner_workload"))


def report_top_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_active_users(_wh(spark, folder, "top_active_users").stg_activities)


def report_deals_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder, "deals_by_channel")
    return reports.deals_by_channel(wh.stg_deal_changes, wh.stg_fields)


def report_deal_stage_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return sales_reports.deal_stage_funnel(_wh(spark, folder, "deal_stage_funnel"))


def report_stage_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.stage_transitions(_wh(spark, folder, "stage_transitions").dim_deal_history())


def report_stage_regressions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.stage_regressions(_wh(spark, folder, "stage_regressions").dim_deal_history())


def report_stage_dwell_time(spark: SparkSession, folder: str) -> DataFrame:
    return sales_reports.stage_dwell_time(_wh(spark, folder, "stage_dwell_time"))


def report_owner_win_rates(spark: SparkSession, folder: str) -> DataFrame:
    return sales_reports.owner_win_rates(_wh(spark, folder, "owner_win_rates"))


def report_lost_reason_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sales_reports.lost_reason_summary(_wh(spark, folder, "lost_reason_summary"))


def report_owner_handover_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.owner_handover_counts(_wh(spark, folder, "owner_handover_counts").dim_deal_history())


def report_open_deals_daily_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return sales_reports.open_deals_daily_snapshot(_wh(spark, folder, "open_deals_daily_snapshot"))


def report_activity_daily_by_user(spark: SparkSession, folder: str) -> DataFrame:
    return reports.activity_daily_by_user(_wh(spark, folder, "activity_daily_by_user").stg_activities)


def report_activity_completion_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return sales_reports.activity_completion_by_type(_wh(spark, folder, "activity_completion_by_type"))


def report_activities_by_deal_stage(spark: SparkSession, folder: str) -> DataFrame:
    return sales_reports.activities_by_deal_stage(_wh(spark, folder, "activities_by_deal_stage"))


def report_weekly_closed_deals(spark: SparkSession, folder: str) -> DataFrame:
    return sales_reports.weekly_closed_deals(_wh(spark, folder, "weekly_closed_deals"))


def report_approx_distinct_deals_per_user(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_distinct_deals_per_user(_wh(spark, folder, "approx_distinct_deals").stg_activities)


def report_approx_days_to_close_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder, "approx_days_to_close_quantiles")
    return reports.approx_days_to_close_quantiles(wh.store("fact_deals_strict", wh.fact_deals("strict")))


def report_approx_frequent_deals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_frequent_deals(_wh(spark, folder, "approx_frequent_deals").stg_activities)


def report_sample_activity_audit(spark: SparkSession, folder: str) -> DataFrame:
    sample = reports.sample_activity_audit(spark.read.parquet(f"{folder}/activity.parquet"))
    return staging.stg_activities(as_raw(sample, "activity"))


def report_user_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Users linked through shared (staged) email addresses, one row per user id."""
    wh = _wh(spark, folder, "user_identity_clusters")
    links = wh.stg_users.select("user_id", "email").distinct()
    first = links.where("email is not null").groupBy("email").agg(F.min("user_id").alias("first_user"))
    linked = connected_components(links.join(first, "email"), "user_id", "first_user")
    components = links.select("user_id").distinct().join(linked, F.col("user_id") == F.col("node"), "left").select(
        "user_id", F.coalesce("component", "user_id").alias("component")
    )
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return components.join(sizes, "component").select(
        "user_id", F.col("component").alias("cluster_id"), "cluster_size"
    )


def report_won_value(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder, "won_value_report")
    return reports.won_value_report(wh.deal_outcomes(), reports.latest_deal_values(wh.stg_deal_changes))


def report_activity_type_win_rates(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder, "activity_type_win_rates")
    return reports.activity_type_win_rates(wh.deal_outcomes(), wh.stg_activities)


# predictive views ----------------------------------------------------------------


def report_stage_win_probability(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder, "stage_win_probability")
    return models.stage_win_probability(wh.dim_deal_history(), wh.deal_outcomes())


def report_deal_win_propensity(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder, "deal_win_propensity")
    return models.deal_win_propensity(wh.dense_deal_history(), wh.deal_outcomes(), wh.stg_activities)


def report_deal_close_forecast(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder, "deal_close_forecast")
    return models.deal_close_forecast(wh.deal_outcomes(), LOG_END)


def report_activity_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder, "activity_volume_anomalies")
    return models.activity_volume_anomalies(reports.activity_daily_by_user(wh.stg_activities))


def report_time_to_close_curve(spark: SparkSession, folder: str) -> DataFrame:
    return deal_analysis.time_to_close_curve(_wh(spark, folder, "time_to_close_curve").deal_outcomes(), LOG_END)


def build_deal_responsibility_history(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder, "deal_responsibility_history")
    return deal_analysis.deal_responsibility_history(wh.dense_deal_history(), wh.dim_users())


def report_active_deals_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Active deals in every month and quarter of the log, from stored daily summaries."""
    wh = _wh(spark, folder, "active_deals_by_period")
    sketches = wh.store("daily_deal_sketches", deal_analysis.daily_deal_sketches(wh.stg_activities))
    ranges = deal_analysis.months_and_quarters(date(2025, 1, 1), LOG_END.date())
    return deal_analysis.active_deals(sketches, spark.createDataFrame(ranges, "first_day date, last_day date"))


def report_winning_activity_sequences(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder, "winning_activity_sequences")
    return deal_analysis.winning_activity_sequences(wh.deal_outcomes(), wh.stg_activities)


def report_expected_revenue(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder, "expected_revenue")
    outcomes = wh.deal_outcomes()
    return deal_analysis.expected_revenue(
        models.deal_close_forecast(outcomes, LOG_END),
        reports.latest_deal_values(wh.stg_deal_changes),
        models.stage_win_probability(wh.dim_deal_history(), outcomes),
    )


def report_open_value_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly movements of the value of open deals over the whole log."""
    wh = _wh(spark, folder, "open_value_movements")
    latest = wh.store("latest_deal_values", reports.latest_deal_values(wh.stg_deal_changes))
    return deal_analysis.open_value_movements(wh.dense_deal_history(), wh.stg_deal_changes, latest, date(2025, 1, 1), date(2026, 6, 1))


def report_readable_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder, "readable_audit_log")
    return audit.readable_audit_log(wh.stg_deal_changes, wh.stg_fields, wh.dim_users())
