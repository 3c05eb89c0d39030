"""The daily full refresh: land exports, stage, check, build marts, publish.

Layout below a warehouse ``root``::

    root/raw/<export>            raw text tables, replaced on every load
    root/runs/<run_id>/<table>   staging tables, the quality report and marts of a run
    root/runs/<run_id>/parts     which files make up tables that are split by month
    root/commits/<run_id>        one-row marker written after a run's marts all exist

A run writes only into its own folder, so a run that stops part-way leaves nothing
that readers use: ``current_run`` picks the newest committed run, and all marts are
read from that one run, so readers never mix marts from different runs.  Restarting
simply runs again with a new run id; the abandoned folder is never read.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.plans import marts, quality
from crmlake.plans.run_tables import MONTH, load_parts, month_of, read_parts, read_table, save_parts, write_months
from crmlake.plans.warehouse import Warehouse
from crmlake.session import path_exists, write_table
from crmlake.sources.raw import EXPORTS, append_raw, read_csv_export, write_raw

STAGING_TABLES = [
    "stg_users",
    "stg_activities",
    "stg_activity_types",
    "stg_deal_changes",
    "stg_stages",
    "stg_fields",
]
MART_TABLES = [
    "dim_activity_types",
    "dim_fields",
    "dim_lost_reasons",
    "dim_stages",
    "dim_users",
    "dim_deal_history",
    "fact_activities",
    "fact_deals",
]
REPORT_SCHEMA = "layer string, table_name string, status string, row_count bigint"


def land_raw_exports(spark: SparkSession, export_dir: str, raw_root: str) -> DataFrame:
    """Load ``<export_dir>/<export>.csv`` for all six exports into ``raw_root``.

    Each raw table is replaced, so loading the same files twice leaves the same
    tables.  A missing export fails before any table is replaced.  Returns one row per
    export with the number of data rows landed.
    """
    frames = {t: read_csv_export(spark, f"{export_dir}/{t}.csv", t) for t in EXPORTS}
    counts = []
    for table, df in frames.items():
        write_raw(df, f"{raw_root}/{table}", table)
        counts.append((table, spark.read.parquet(f"{raw_root}/{table}").count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def append_raw_batch(spark: SparkSession, batch: DataFrame, table_path: str, table: str) -> DataFrame:
    """Append ``batch`` to the raw table at ``table_path``; every row is kept."""
    append_raw(batch, table_path, table)
    return spark.read.parquet(table_path)


def new_run_id() -> str:
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def commit_run(spark: SparkSession, commits: str, run_id: str, batch: str | None = None) -> None:
    """Make ``run_id`` the newest completed run of the marker folder ``commits``.

    ``batch`` may name the batch of new rows that the run applied.
    """
    committed = datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    marker = spark.createDataFrame([(committed, batch)], "committed_at string, batch string")
    marker.write.mode("overwrite").parquet(f"{commits}/run_id={run_id}")


def newest_run(spark: SparkSession, folder: str) -> str | None:
    """The newest run id in a marker folder, or None before the first commit."""
    if not path_exists(spark, folder):
        return None
    commits = spark.read.option("basePath", folder).parquet(folder)
    if "run_id" not in commits.columns:
        return None
    row = commits.agg(F.max("run_id")).first()
    return row[0] if row else None


def current_run(spark: SparkSession, root: str) -> str:
    """The folder of the newest committed refresh below ``root``."""
    run = newest_run(spark, f"{root}/commits")
    if run is None:
        raise FileNotFoundError(f"no committed run below {root}")
    return f"{root}/runs/{run}"


def read_mart(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A mart of the newest committed run."""
    return read_table(spark, current_run(spark, root), table)


def open_warehouse(spark: SparkSession, root: str, out_dir: str) -> Warehouse:
    """The stored staging and mart tables of the newest committed run, for reports.

    What a report has to derive beyond them is written to ``out_dir``.
    """
    run_dir = current_run(spark, root)
    parts = load_parts(spark, run_dir)
    tables = {t: read_table(spark, run_dir, t, parts) for t in [*STAGING_TABLES, *MART_TABLES]}
    return Warehouse(spark, f"{root}/raw", out_dir, stored=tables)


#: Marts that are split by month, and how each month is sorted.
MONTHLY_ORDER = {
    "dim_deal_history": ["deal_id", "valid_from"],
    "fact_activities": ["user_id", "user_total_activity_count"],
    "fact_deals": ["deal_id", "changed_staged_count"],
}


def monthly_deal_history(history: DataFrame) -> DataFrame:
    """Versions by the month in which they ended, so only the open ones and new months change daily."""
    return history.withColumn(MONTH, month_of("valid_to"))


def monthly_fact_activities(stg_activities: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The activity fact by the month of the activity."""
    fact = marts.fact_activities(
        stg_activities, dims["dim_users"], dims["dim_deal_history"], dims["dim_activity_types"], in_user_ranges=True
    )
    return fact.select(*marts.FACT_ACTIVITY_COLUMNS, month_of("activity_timestamp").alias(MONTH))


def monthly_fact_deals(history: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The deal fact by the month of the change."""
    fact = marts.fact_deals(history, dims["dim_fields"], dims["dim_users"], dims["dim_stages"], dims["dim_lost_reasons"], keep_time=True)
    return fact.withColumn(MONTH, month_of("valid_from")).drop("valid_from")


def build_warehouse(
    spark: SparkSession,
    export_dir: str,
    root: str,
    *,
    on_failure: str = "block",
) -> DataFrame:
    """Run the full refresh and return one status row per table of the run.

    ``on_failure="block"`` writes no mart when a check fails (earlier committed marts
    stay current); ``"warn"`` records the failures and builds the marts anyway.
    """
    if on_failure not in ("block", "warn"):
        raise ValueError("on_failure must be 'block' or 'warn'")
    raw_root = f"{root}/raw"
    report = []
    landed = land_raw_exports(spark, export_dir, raw_root)
    for row in landed.collect():
        report.append(("raw", row.table_name, "written", row.row_count))

    run_id = new_run_id()
    run_dir = f"{root}/runs/{run_id}"
    raw_tables = {t: spark.read.parquet(f"{raw_root}/{t}") for t in EXPORTS}
    wh = Warehouse(spark, raw_root, run_dir, raw_tables=raw_tables)
    staged = wh.store_staging()
    for name in STAGING_TABLES:
        report.append(("staging", name, "written", staged[name].count()))
    checks = write_table(quality.quality_report(staged), f"{run_dir}/quality_report")
    passed = checks.where(~F.col("passed")).limit(1).count() == 0

    if not passed and on_failure == "block":
        report += [("mart", name, "blocked", None) for name in MART_TABLES]
        return spark.createDataFrame(report, REPORT_SCHEMA)

    parts = {t: [(None, f"{raw_root}/{t}")] for t in EXPORTS}

    def store_monthly(name: str, rows: DataFrame) -> DataFrame:
        parts[name] = write_months(rows, f"{run_dir}/{name}", MONTHLY_ORDER[name], is_grouped=True)
        return read_parts(spark, parts[name])

    stored = Warehouse(spark, raw_root, run_dir, stored=staged)
    built = stored.store_dimensions(*(t for t in MART_TABLES if t.startswith("dim_") and t not in MONTHLY_ORDER))
    built["dim_deal_history"] = store_monthly("dim_deal_history", monthly_deal_history(marts.dim_deal_history(staged["stg_deal_changes"])))
    built["fact_activities"] = store_monthly("fact_activities", monthly_fact_activities(staged["stg_activities"], built))
    built["fact_deals"] = store_monthly("fact_deals", monthly_fact_deals(built["dim_deal_history"], built))
    save_parts(spark, run_dir, parts)
    for name in MART_TABLES:
        report.append(("mart", name, "written", built[name].count()))
    commit_run(spark, f"{root}/commits", run_id)
    return spark.createDataFrame(report, REPORT_SCHEMA)
