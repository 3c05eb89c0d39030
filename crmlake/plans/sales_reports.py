"""The standing sales reports: each from a warehouse, and all ten after a refresh.

Layout below a warehouse ``root``, beside what the refresh writes::

    root/reports/<report_run>/<report>          the ten reports of one run
    root/report_commits/run_id=<report_run>     one-row marker written after all ten exist
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from crmlake.plans import refresh, reports
from crmlake.plans.warehouse import Warehouse

# End of the change log: the cutoff for "recent" and "stale" questions.
LOG_END = datetime(2026, 6, 30)
# First and last day of the daily open-deal snapshot.
SNAPSHOT_FIRST_DAY = date(2025, 1, 1)
SNAPSHOT_LAST_DAY = date(2026, 6, 29)


def deal_outcomes(wh: Warehouse) -> DataFrame:
    return wh.deal_outcomes()


def deal_stage_funnel(wh: Warehouse) -> DataFrame:
    return reports.deal_stage_funnel(wh.dim_deal_history(), wh.dim_stages())


def stage_dwell_time(wh: Warehouse, end: datetime = LOG_END) -> DataFrame:
    return reports.stage_dwell_time(wh.dense_deal_history(), end)


def owner_win_rates(wh: Warehouse) -> DataFrame:
    return reports.owner_win_rates(wh.deal_outcomes(), wh.dim_users())


def owner_workload(wh: Warehouse, end: datetime = LOG_END) -> DataFrame:
    return reports.owner_workload(wh.deal_outcomes(), wh.stg_activities, end)


def lost_reason_summary(wh: Warehouse) -> DataFrame:
    return reports.lost_reason_summary(wh.deal_outcomes(), wh.dim_lost_reasons())


def weekly_closed_deals(wh: Warehouse) -> DataFrame:
    return reports.weekly_closed_deals(wh.deal_outcomes())


def open_deals_daily_snapshot(
    wh: Warehouse, first_day: date = SNAPSHOT_FIRST_DAY, last_day: date = SNAPSHOT_LAST_DAY
) -> DataFrame:
    return reports.open_deals_daily_snapshot(wh.dense_deal_history(), first_day, last_day)


def activities_by_deal_stage(wh: Warehouse) -> DataFrame:
    return reports.activities_by_deal_stage(wh.stg_activities, wh.dense_deal_history())


def activity_completion_by_type(wh: Warehouse) -> DataFrame:
    return reports.activity_completion_by_type(wh.stg_activities, wh.dim_activity_types())


REPORTS = {
    "deal_outcomes": deal_outcomes,
    "deal_stage_funnel": deal_stage_funnel,
    "stage_dwell_time": stage_dwell_time,
    "owner_win_rates": owner_win_rates,
    "owner_workload": owner_workload,
    "lost_reason_summary": lost_reason_summary,
    "weekly_closed_deals": weekly_closed_deals,
    "open_deals_daily_snapshot": open_deals_daily_snapshot,
    "activities_by_deal_stage": activities_by_deal_stage,
    "activity_completion_by_type": activity_completion_by_type,
}


def write_sales_reports(spark: SparkSession, root: str) -> DataFrame:
    """Write all ten reports from the newest completed refresh below ``root``.

    Only that refresh's stored tables are read, never the exports, and all reports come
    from the same one even if a newer refresh completes meanwhile.  Readers see the new
    reports in place of the earlier ones once all ten are written.  Returns one row per
    report with its number of rows.
    """
    run_id = refresh.new_run_id()
    wh = refresh.open_warehouse(spark, root, f"{root}/reports/{run_id}")
    counts = [(name, wh.store(name, report(wh)).count()) for name, report in REPORTS.items()]
    refresh.commit_run(spark, f"{root}/report_commits", run_id)
    return spark.createDataFrame(counts, "report_name string, row_count bigint")


def read_report(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A report of the newest completed run of ``write_sales_reports``."""
    run_id = refresh.newest_run(spark, f"{root}/report_commits")
    if run_id is None:
        raise FileNotFoundError(f"no sales reports below {root}")
    return spark.read.parquet(f"{root}/reports/{run_id}/{name}")
