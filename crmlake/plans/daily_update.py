"""Bringing a stored warehouse up to date with one batch of new export rows.

The update is a run of its own below the warehouse ``root``, committed like a full refresh, so its
tables always belong together and a stopped update leaves nothing that readers use.  It differs
in what it computes and writes:

* new rows are staged once and added to the earlier files of their table;
* versions and facts are derived again only for the users and deals that the batch can affect;
* a mart's months whose rows come out unchanged keep their files.

The result equals a full refresh over all rows.  A batch has a name, and is applied once however
often it is sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.operators.temporal import scd2
from crmlake.plans import marts, quality, refresh
from crmlake.plans.run_tables import MONTH, Parts, load_parts, read_parts, read_table, save_parts, write_months
from crmlake.plans.warehouse import Warehouse
from crmlake.session import write_table
from crmlake.sources.raw import EXPORTS, read_csv_export, write_raw

#: Exports that arrive as new rows; the others arrive whole and replace the earlier ones.
GROWING = {"activity": "stg_activities", "deal_changes": "stg_deal_changes", "users": "stg_users"}
LOOKUPS = ["dim_activity_types", "dim_fields", "dim_stages", "dim_lost_reasons"]


def is_applied(spark: SparkSession, root: str, batch: str) -> bool:
    """Whether a committed run has applied the batch of that name."""
    commits = spark.read.schema("committed_at string, batch string, run_id string").parquet(f"{root}/commits")
    return bool(commits.where(F.col("batch") == batch).take(1))


def update_warehouse(spark: SparkSession, export_dir: str, root: str, batch: str) -> str:
    """Apply the ``batch`` to the newest run below ``root``; returns the folder of the run then current.

    ``<export_dir>/<export>.csv`` are six exports as for a full refresh, but with only the new rows
    of activities, deal changes and users.  Exact repeats are kept.  The lookups are whole.
    """
    old_dir = refresh.current_run(spark, root)
    if is_applied(spark, root, batch):
        return old_dir
    exports = {t: read_csv_export(spark, f"{export_dir}/{t}.csv", t) for t in EXPORTS}
    run_id = refresh.new_run_id()
    run_dir = f"{root}/runs/{run_id}"
    old_parts = load_parts(spark, old_dir)
    parts: Parts = {}

    def earlier(table: str) -> list[tuple[str | None, str]]:
        return old_parts.get(table) or [(None, f"{old_dir}/{table}")]

    for table in EXPORTS:
        write_raw(exports[table], f"{run_dir}/raw/{table}", table)
        parts[table] = [*(earlier(table) if table in GROWING else []), (None, f"{run_dir}/raw/{table}")]
    landed = {t: spark.read.parquet(f"{run_dir}/raw/{t}") for t in EXPORTS}
    wh = Warehouse(spark, f"{run_dir}/raw", run_dir, raw_tables=landed)
    new = wh.store_staging()
    for table in new:
        parts[table] = [*(earlier(table) if table in GROWING.values() else []), (None, f"{run_dir}/{table}")]
    staged = {table: read_parts(spark, parts[table]) for table in new}
    write_table(quality.quality_report(staged), f"{run_dir}/quality_report")

    dims = Warehouse(spark, f"{run_dir}/raw", run_dir, stored=staged).store_dimensions(*LOOKUPS)
    old_dims = {name: read_table(spark, old_dir, name, old_parts) for name in [*LOOKUPS, "dim_users"]}
    other = {name for name in LOOKUPS if _months(dims[name]) != _months(old_dims[name])}

    users = write_table(new["stg_users"].select("user_id").distinct(), f"{run_dir}/changed/users")
    versions = marts.dim_users(_of(staged["stg_users"], users))
    dims["dim_users"] = write_table(_not_of(old_dims["dim_users"], users).unionByName(versions), f"{run_dir}/dim_users")

    def replace(table: str, rows: DataFrame, touched: DataFrame | None) -> DataFrame:
        parts[table] = _replace_months(spark, run_dir, table, earlier(table), rows, touched)
        return read_parts(spark, parts[table])

    deals = write_table(new["stg_deal_changes"].select("deal_id").distinct(), f"{run_dir}/changed/deals")
    events = marts.deal_events(new["stg_deal_changes"])
    known = _of(read_parts(spark, earlier("dim_deal_history")), deals).select(events.columns)
    history = scd2(known.unionByName(events), "deal_id", "valid_from", marts.deal_history_order()[1:], "deal_snapshot_sk")
    history = replace("dim_deal_history", refresh.monthly_deal_history(history.select(*marts.DEAL_HISTORY_COLUMNS)), deals)
    dims["dim_deal_history"] = history

    # A user's new version changes the links of all that the user ever owned or did.
    if other & {"dim_fields", "dim_stages", "dim_lost_reasons"}:
        replace("fact_deals", refresh.monthly_fact_deals(history, dims), None)
    else:
        owned = history.select("deal_id", F.col("user_id_event").cast("bigint").alias("user_id")).where("user_id is not null")
        touched = write_table(_of(owned, users).select("deal_id").unionByName(deals).distinct(), f"{run_dir}/changed/deals_of_facts")
        replace("fact_deals", refresh.monthly_fact_deals(_of(history, touched), dims), touched)

    acts = staged["stg_activities"]
    if "dim_activity_types" in other:
        replace("fact_activities", refresh.monthly_fact_activities(acts, dims), None)
    else:
        met = _of(acts.where("deal_id is not null"), deals).select("user_id")
        touched = met.unionByName(new["stg_activities"].select("user_id")).unionByName(users).distinct()
        touched = write_table(touched, f"{run_dir}/changed/users_of_facts")
        replace("fact_activities", refresh.monthly_fact_activities(_of(acts, touched), dims), touched)

    save_parts(spark, run_dir, parts)
    refresh.commit_run(spark, f"{root}/commits", run_id, batch)
    return run_dir


def _of(rows: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows with one of the ``keys``, a table of one column; NULL is a key too."""
    key = keys.columns[0]
    return rows.join(keys.withColumnRenamed(key, "_k"), F.col(key).eqNullSafe(F.col("_k")), how)


def _not_of(rows: DataFrame, keys: DataFrame) -> DataFrame:
    return _of(rows, keys, "left_anti")


def _months(rows: DataFrame) -> dict[str, tuple]:
    """For each month the number of rows and a sum over their hashes, whatever their order."""
    if MONTH not in rows.columns:
        rows = rows.withColumn(MONTH, F.lit("all"))
    columns = sorted(c for c in rows.columns if c != MONTH)
    hashed = F.xxhash64(*columns, *(F.col(c).isNull() for c in columns)).cast("decimal(20,0)")
    return {r[MONTH]: (r["n"], r["hashes"]) for r in rows.groupBy(MONTH).agg(F.count("*").alias("n"), F.sum(hashed).alias("hashes")).collect()}


def _replace_months(
    spark: SparkSession, run_dir: str, table: str, earlier: list[tuple[str | None, str]], rows: DataFrame, touched: DataFrame | None
) -> list[tuple[str | None, str]]:
    """The parts of ``table`` after all its rows with ``touched`` keys are replaced by ``rows``.

    Without ``touched``, ``rows`` are the whole table.
    """
    rows = write_table(rows, f"{run_dir}/changed/{table}")
    old = read_parts(spark, earlier, with_month=True)
    before, after = _months(old if touched is None else _of(old, touched)), _months(rows)
    changed = {month for month in before.keys() | after.keys() if before.get(month) != after.get(month)}
    same = [part for part in earlier if part[0] not in changed]
    if not changed:
        return same
    fresh, replaced = rows.where(F.col(MONTH).isin(*changed)), [part for part in earlier if part[0] in changed]
    if touched is not None and replaced:
        fresh = fresh.unionByName(_not_of(read_parts(spark, replaced, with_month=True), touched))
    return same + write_months(fresh, f"{run_dir}/{table}", refresh.MONTHLY_ORDER[table])
