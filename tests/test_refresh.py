"""Full refreshes and daily updates of a stored warehouse, on rows made up for the tests."""

import csv

from crmlake.plans import daily_update, refresh
from crmlake.plans.run_tables import load_parts
from crmlake.sources.raw import EXPORTS, RAW_COLUMNS, append_raw, write_raw
from tests.helpers import spark_rows

TABLES = {
    "users": [("1", "Ann", "ann@example.com", "2025-01-01"), ("2", "Bo", "bo@example.com", "2025-01-01")],
    "activity_types": [("1", "Call", "Yes", "call")],
    "stages": [("1", "First"), ("2", "Second")],
    "fields": [("5", "stage_id", "Stage", '[{"id":"1","label":"First"}]'), ("6", "user_id", "Owner", "")],
    "deal_changes": [
        ("10", "2025-01-05T08:00:00", "add_time", "2025-01-05"),
        ("10", "2025-01-06T08:00:00", "user_id", "1"),
        ("10", "2025-02-06T08:00:00", "stage_id", "1"),
        ("11", "2025-02-07T08:00:00", "user_id", "2"),
        ("11", "2025-03-07T08:00:00", "stage_id", "1"),
    ],
    "activity": [
        ("100", "call", "1", "10", "True", "2025-01-07T08:00:00"),
        ("101", "call", "1", "10", "False", "2025-02-07T08:00:00"),
        ("102", "call", "2", "11", "True", "2025-03-08T08:00:00"),
    ],
}


def export(folder, tables):
    folder.mkdir()
    for name in EXPORTS:
        with open(folder / f"{name}.csv", "w", newline="") as file:
            csv.writer(file).writerows([RAW_COLUMNS[name], *tables[name]])
    return str(folder)


def test_a_failed_check_blocks_the_marts_and_keeps_the_earlier_ones(spark, tmp_path):
    root = str(tmp_path / "warehouse")
    built = refresh.build_warehouse(spark, export(tmp_path / "good", TABLES), root)
    assert {r.status for r in built.collect()} == {"written"}
    before = spark_rows(refresh.read_mart(spark, root, "fact_activities"))
    assert len(before) == 3
    orphan = TABLES | {"activity": [*TABLES["activity"], ("103", "call", "99", "10", "True", "2025-03-09")]}
    blocked = {(r.layer, r.table_name): (r.status, r.row_count) for r in refresh.build_warehouse(spark, export(tmp_path / "bad", orphan), root).collect()}
    assert {table for (layer, table), found in blocked.items() if found == ("blocked", None)} == set(refresh.MART_TABLES)
    assert blocked["raw", "activity"] == blocked["staging", "stg_activities"] == ("written", 4)
    assert spark_rows(refresh.read_mart(spark, root, "fact_activities")) == before


def test_loads_replace_and_appends_keep_every_row(spark, tmp_path):
    path, rows = str(tmp_path / "stages"), spark.createDataFrame([("1", "a"), ("1", "a")], "stage_id string, stage_name string")
    for _ in range(2):
        write_raw(rows, path, "stages")
        assert spark.read.parquet(path).count() == 2
    append_raw(rows.select("stage_name", "stage_id"), path, "stages")
    assert spark_rows(spark.read.parquet(path)) == [("1", "a")] * 4


def test_an_update_equals_a_full_refresh_and_keeps_closed_months(spark, tmp_path):
    more = {
        "users": [("2", "Bo", "bo@new.example.com", "2025-04-01")],
        "deal_changes": [("10", "2025-04-02T08:00:00", "stage_id", "2"), ("12", "2025-04-02T08:00:00", "user_id", "1")],
        "activity": [("103", "call", "1", "10", "True", "2025-04-03T08:00:00"), ("103", "call", "1", "10", "True", "2025-04-03T08:00:00")],
    }
    updated, full = str(tmp_path / "updated"), str(tmp_path / "full")
    refresh.build_warehouse(spark, export(tmp_path / "first", TABLES), updated)
    first = load_parts(spark, refresh.current_run(spark, updated))
    later = export(tmp_path / "later", TABLES | more)
    runs = {daily_update.update_warehouse(spark, later, updated, "april") for _ in range(2)}
    assert runs == {refresh.current_run(spark, updated)}
    whole = {name: rows + more.get(name, []) for name, rows in TABLES.items()}
    refresh.build_warehouse(spark, export(tmp_path / "whole", whole), full, on_failure="warn")
    for table in [*refresh.STAGING_TABLES, *refresh.MART_TABLES, "quality_report"]:
        assert spark_rows(refresh.read_mart(spark, updated, table)) == spark_rows(refresh.read_mart(spark, full, table)), table
    parts = load_parts(spark, runs.pop())
    # The second user's new version only changes the months in which that user got a deal or did something.
    kept = {table: {month for month, path in parts[table] if (month, path) in first[table]} for table in refresh.MONTHLY_ORDER}
    assert kept == {"dim_deal_history": {"2025-01", "2025-02", "2025-03"}, "fact_activities": {"2025-01", "2025-02"}, "fact_deals": {"2025-01", "2025-03"}}


def test_a_month_is_a_few_small_files_in_order(spark, tmp_path):
    root = str(tmp_path / "warehouse")
    refresh.build_warehouse(spark, export(tmp_path / "exports", TABLES), root)
    for table, order in refresh.MONTHLY_ORDER.items():
        files = refresh.read_mart(spark, root, table).inputFiles()
        assert all(file.endswith(".zstd.parquet") for file in files)
        for file in files:
            found = [tuple(r) for r in spark.read.parquet(file).select(order).collect()]
            assert found == sorted(found)
