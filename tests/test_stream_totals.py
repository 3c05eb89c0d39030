"""Running totals of streams, over rows made up for the tests."""

import datetime as dt
import os

from crmlake.sources.raw import raw_schema
from crmlake.streaming import jobs as streams
from tests.helpers import rows_of_records, spark_rows

DAYS = ["2025-01-01", "2025-01-02", "2025-01-01", "2025-01-03", "2025-01-01"]


def deliver(spark, folder, table, rows):
    """One more file, which is a trigger of its own."""
    spark.createDataFrame(rows, raw_schema(table)).coalesce(1).write.mode("append").parquet(folder)


def test_daily_totals_are_kept_on_disk_across_restarts(spark, scratch):
    """A late row counts in its own day, and no trigger holds all totals in memory."""
    for n, day in enumerate(DAYS):
        deliver(spark, f"{scratch}/in", "activity", [(str(n), "call", "7", "1", "True", f"{day}T10:00:00"), (str(n), "call", None, "1", "False", day)])
        if n != 1:  # two files wait for the third run
            streams.start_daily_activity_windows(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/checkpoint", files_per_trigger=1).awaitTermination()
    day = lambda text: dt.datetime.fromisoformat(text)
    expected = [(user, day(d), DAYS.count(d), DAYS.count(d) if user else 0) for user in (7, None) for d in set(DAYS)]
    assert spark_rows(spark.read.parquet(f"{scratch}/out").select("user_id", "window_start", "activities", "done")) == rows_of_records(expected)
    assert not os.path.exists(f"{scratch}/checkpoint/state")


def test_deal_state_takes_late_changes_in_their_place(spark, scratch):
    changes = [("3", "stage_id", "4"), ("1", "stage_id", "2"), ("2", "user_id", "8"), ("3", "stage_id", "3"), ("1", "title", "x")]
    for day, key, value in changes:
        deliver(spark, f"{scratch}/in", "deal_changes", [("1", f"2025-01-0{day}T00:00:00", key, value)])
    for _ in range(2):
        streams.start_deal_state(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/checkpoint", files_per_trigger=2).awaitTermination()
    found = spark.read.parquet(f"{scratch}/out").select("deal_id", "created_at", "stage_id", "owner_id", "lost_reason_id", "last_change_at")
    assert spark_rows(found) == rows_of_records([(1, None, 4, 8, None, dt.datetime(2025, 1, 3))])


def test_a_check_without_failures_shows_zero(spark, scratch):
    users, types = spark.sql("select 7L user_id"), spark.sql("select 'call' activity_type_key")
    for owner in ("7", "8", None, "8"):
        deliver(spark, f"{scratch}/in", "activity", [("1", " Call", owner, "1", "True", "2025-01-01")])
    for _ in range(2):
        streams.start_activity_quality_monitor(
            spark, f"{scratch}/in", users, types, f"{scratch}/out", f"{scratch}/checkpoint", files_per_trigger=1
        ).awaitTermination()
    found = {r["check_name"]: r["failures"] for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert found == {"missing_activity_id": 0, "missing_owner": 1, "unknown_owner": 2, "unknown_type": 0}
