"""Landing exports, merging into stored tables and strict parsing, on rows made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crmlake.functions.timestamps import parse_timestamp
from crmlake.functions.values import json_array_elements, json_member, surrogate_key, try_integer
from crmlake.operators.graph import connected_components
from crmlake.plans import incremental, marts, models, reports, staging
from crmlake.sources.raw import EXPORTS, read_csv_export, reset_raw, write_raw
from crmlake.streaming import jobs as streams
from tests.helpers import spark_rows

CHANGES = "deal_id string, change_time string, changed_field_key string, new_value string"


def changes(spark, rows):
    return spark.createDataFrame(rows, CHANGES)


def test_texts_that_only_nearly_fit_are_refused(spark):
    times = ["2025-01-02T03:04:05+02:00", "2025-01-02T03:04:05+02:00\n", "2025-01-02T06:07:60", "1735787045\n"]
    rows = spark.createDataFrame([(t,) for t in times], "t string").select(parse_timestamp("t")).collect()
    assert [r[0] for r in rows] == [dt.datetime(2025, 1, 2, 1, 4, 5), None, None, None]
    assert spark.range(1).select(try_integer(F.lit("7\n")), try_integer(F.lit(" 7 "))).first()[:] == (None, 7)


def test_option_lists_are_strict_json(spark):
    texts = ['[{"id": 7, "label": "a"}, "{\\"id\\":\\"9\\"}", {"id": ""}]', '[{"id":"1"}] junk', '[{"id":"1"}', '{"id":"1"}', "", None]
    table = spark.createDataFrame(list(enumerate(texts)), "n int, t string")
    found = table.select("n", F.explode_outer(json_array_elements("t")).alias("e")).select("n", json_member("e", "id"), json_member("e", "label"))
    assert sorted(map(tuple, found.collect()), key=str) == [
        (0, "7", "a"), (0, None, None), (0, None, None), (1, None, None), (2, None, None), (3, None, None), (4, None, None), (5, None, None)
    ]


def test_keys_and_durations_ignore_summer_time(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        rows = spark.sql("select 1 deal_id, 5 stage_id, timestamp_ntz'2024-03-31 01:30:00' valid_from, timestamp_ntz'2024-03-31 03:30:00' valid_to")
        assert reports.stage_dwell_time(rows, dt.datetime(2025, 1, 1)).first()["total_days"] == pytest.approx(2 / 24)
        keys = spark.sql("select explode(array(timestamp_ntz'2024-03-31 02:30:00', timestamp_ntz'2024-03-31 03:30:00')) t")
        assert keys.select(surrogate_key(F.lit(1), "t").alias("k")).distinct().count() == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_quoted_line_breaks_and_other_column_orders(spark, scratch, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text('done,activity_id,type,assigned_to_user,deal_id,due_to\nTrue,1,"two\nlines, ""quoted""",7,,2025-01-02\n')
    expected = [("1", 'two\nlines, "quoted"', "7", None, "True", "2025-01-02")]
    assert [tuple(r) for r in read_csv_export(spark, str(tmp_path / "in" / "a.csv"), "activity").collect()] == expected
    start = lambda: streams.start_raw_landing(spark, str(tmp_path / "in"), f"{scratch}/raw", f"{scratch}/ckpt", files_per_trigger=1)
    start().awaitTermination()
    (tmp_path / "in" / "b.csv").write_text("activity_id,type,assigned_to_user,deal_id,done,due_to\n2,call,7,3,False,2025-01-03\n")
    start().awaitTermination()
    landed = spark.read.parquet(f"{scratch}/raw").drop("batch_id")
    assert sorted(map(tuple, landed.collect())) == [*expected, ("2", "call", "7", "3", "False", "2025-01-03")]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_csv_export(spark, str(tmp_path / "missing.csv"), "activity")


def test_exports_are_split_unless_a_quoted_cell_has_a_line_break(spark, tmp_path):
    head, row = "deal_id,change_time,changed_field_key,new_value\n", '1,2025-01-02,title,"a ""b"", c"\n'
    (tmp_path / "plain.csv").write_text(head + row * 5000)
    (tmp_path / "broken.csv").write_text(head + row * 5000 + '2,2025-01-02,notes,"two\nlines"\n')
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    try:
        plain, broken = (read_csv_export(spark, str(tmp_path / f"{name}.csv"), "deal_changes") for name in ("plain", "broken"))
        assert plain.rdd.getNumPartitions() > 4
        assert {tuple(r) for r in plain.collect()} == {("1", "2025-01-02", "title", 'a "b", c')}
        assert plain.count() == 5000 and broken.count() == 5001
        assert broken.where("deal_id = 2").first()["new_value"] == "two\nlines"
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_reset_leaves_six_empty_tables(spark, scratch):
    write_raw(changes(spark, [("1", "2025-01-01", "stage_id", "1")] * 2), f"{scratch}/deal_changes", "deal_changes")
    assert sorted(map(tuple, reset_raw(spark, scratch).collect())) == sorted((t, 2 if t == "deal_changes" else 0, 0) for t in EXPORTS)


EARLIER = [("1", "2025-01-01T00:00:00", "stage_id", "1"), ("1", "2025-01-05T00:00:00", "stage_id", "3"), ("2", "2025-01-01T00:00:00", "user_id", "7")]
LATER = [("1", "2025-01-03T00:00:00", "stage_id", "2"), ("3", "2025-01-04T00:00:00", "stage_id", "1")]


def test_a_stream_keeps_the_history_that_was_stored_before(spark, scratch):
    rebuilt = marts.dim_deal_history(staging.stg_deal_changes(changes(spark, EARLIER + LATER)))
    stored = marts.dim_deal_history(staging.stg_deal_changes(changes(spark, EARLIER)))
    incremental.write_bucketed(stored, f"{scratch}/history", "deal_id", 4)
    changes(spark, LATER).coalesce(1).write.parquet(f"{scratch}/in")
    for _ in range(2):
        streams.start_deal_history_upsert(spark, f"{scratch}/in", f"{scratch}/history", f"{scratch}/ckpt", buckets=4).awaitTermination()
    assert spark_rows(incremental.read_bucketed(spark, f"{scratch}/history").select(rebuilt.columns)) == spark_rows(rebuilt)


def test_a_stream_keeps_what_other_merges_add_in_between(spark, scratch):
    more, last = [("1", "2025-01-04T00:00:00", "stage_id", "7")], [("1", "2025-01-09T00:00:00", "stage_id", "8")]
    rebuilt = marts.dim_deal_history(staging.stg_deal_changes(changes(spark, EARLIER + LATER + more + last)))
    run = lambda: streams.start_deal_history_upsert(spark, f"{scratch}/in", f"{scratch}/history", f"{scratch}/ckpt", buckets=4).awaitTermination()
    changes(spark, EARLIER + LATER).coalesce(1).write.parquet(f"{scratch}/in")
    run()
    for _ in range(2):
        incremental.merge_deal_history(spark, f"{scratch}/history", changes(spark, more), batch="monday", buckets=4)
    changes(spark, last).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    run()
    assert spark_rows(incremental.read_bucketed(spark, f"{scratch}/history").select(rebuilt.columns)) == spark_rows(rebuilt)


def test_a_replayed_stream_batch_is_merged_once(spark, scratch, monkeypatch):
    """The stream stops after its merge, before it notes the batch as processed."""
    changes(spark, EARLIER).coalesce(1).write.parquet(f"{scratch}/in")
    rebuilt = marts.dim_deal_history(staging.stg_deal_changes(changes(spark, EARLIER)))
    run = lambda: streams.start_deal_history_upsert(spark, f"{scratch}/in", f"{scratch}/history", f"{scratch}/ckpt", buckets=4).awaitTermination()
    merge = incremental.merge_deal_history
    with monkeypatch.context() as m:
        def stop_after(*a, **b):
            merge(*a, **b)
            raise RuntimeError("stopped")

        m.setattr(incremental, "merge_deal_history", stop_after)
        with pytest.raises(Exception, match="stopped"):
            run()
    run()
    assert spark_rows(incremental.read_bucketed(spark, f"{scratch}/history").select(rebuilt.columns)) == spark_rows(rebuilt)


def test_a_merge_that_stopped_half_way_is_finished(spark, scratch, monkeypatch):
    path, last = f"{scratch}/history", [("2", "2025-02-01T00:00:00", "stage_id", "4")]
    rebuilt = marts.dim_deal_history(staging.stg_deal_changes(changes(spark, EARLIER + LATER + last)))
    incremental.write_bucketed(marts.dim_deal_history(staging.stg_deal_changes(changes(spark, EARLIER))), path, "deal_id", 4)
    with monkeypatch.context() as m:
        def stop(*_):
            raise KeyboardInterrupt

        m.setattr(incremental, "_overwrite_buckets", stop)
        with pytest.raises(KeyboardInterrupt):
            incremental.merge_deal_history(spark, path, changes(spark, LATER), buckets=4)
    merged = incremental.merge_deal_history(spark, path, changes(spark, last), buckets=4)
    assert spark_rows(merged.select(rebuilt.columns)) == spark_rows(rebuilt)


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(chain.unionByName(spark.sql("select 900L a, 901L b union all select null, 5L")), "a", "b").collect()
    assert {r["node"]: r["component"] for r in found} == dict.fromkeys(range(201), 0) | {900: 900, 901: 900}


def test_sample_does_not_depend_on_partitions(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.01/activity.parquet")
    sample = reports.sample_activity_audit(table)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    whole = spark_rows(sample)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50k")
    try:
        assert spark_rows(reports.sample_activity_audit(spark.read.parquet(f"{data_dir}/sf0.01/activity.parquet"))) == whole
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert 0.007 < len(whole) / table.count() < 0.013


def test_forecast_looks_at_deals_that_lasted_longer(spark):
    rows = [(i, "won", 1, 1, dt.date(2025, 1, 1), d) for i, d in enumerate([10, 20, 100, 110, 120])]
    rows += [(10, "open", 1, 1, dt.date(2025, 3, 1), None), (11, "open", 1, 1, None, None), (12, "open", 1, 1, dt.date(2024, 1, 1), None)]
    table = spark.createDataFrame(rows, "deal_id int, outcome string, owner_id int, stage_id int, created_at date, days_to_close int")
    found = {r["deal_id"]: r["forecast_close_date"] for r in models.deal_close_forecast(table, dt.datetime(2025, 4, 1)).collect()}
    assert found == {10: dt.date(2025, 3, 1) + dt.timedelta(110), 11: None, 12: None}


def test_won_values_add_up(spark):
    outcomes = spark.createDataFrame(
        [(1, "won", 7, dt.date(2025, 1, 5)), (2, "won", None, dt.date(2025, 1, 9)), (3, "won", 7, dt.date(2025, 2, 1)), (4, "lost", 7, dt.date(2025, 2, 1))],
        "deal_id long, outcome string, owner_id int, closed_at date",
    )
    values = spark.createDataFrame([(1, 10.0, "EUR"), (2, 5.0, "EUR")], "deal_id long, value double, currency string")
    january, february = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    assert {tuple(r) for r in reports.won_value_report(outcomes, values).collect()} == {
        ("owner", january, 7, "EUR", 1, 10.0), ("owner", january, None, "EUR", 1, 5.0), ("owner", february, 7, None, 1, None),
        ("month", january, None, "EUR", 2, 15.0), ("month", february, None, None, 1, None),
        ("total", None, None, "EUR", 2, 15.0), ("total", None, None, None, 1, None),
    }


def test_types_of_activity_before_closing(spark):
    day = lambda d: dt.datetime(2025, 1, d)
    outcomes = spark.createDataFrame([(1, "won", day(9)), (2, "lost", day(9)), (3, "open", None)], "deal_id long, outcome string, closed_at timestamp_ntz")
    rows = [(1, "call", 1, day(2)), (1, "call", 1, day(3)), (2, "call", 1, day(9)), (2, None, 1, day(1)), (1, "mail", 0, day(1)), (3, "mail", 1, day(1))]
    done = spark.createDataFrame(rows, "deal_id long, activity_type_label string, is_done int, activity_timestamp timestamp_ntz")
    assert {tuple(r) for r in reports.activity_type_win_rates(outcomes, done).collect()} == {("call", 1, 1, 1.0, 1, 0, 0.0), (None, 1, 0, 0.0, 1, 1, 1.0)}


def test_a_merge_writes_few_files(spark, scratch):
    """However many tasks merge, each bucket gets one file while it is small."""
    rows = [(str(deal), f"2025-01-{day:02d}T00:00:00", "stage_id", "1") for deal in range(40) for day in (1, 2, 3)]
    path = f"{scratch}/history"
    incremental.write_bucketed(marts.dim_deal_history(staging.stg_deal_changes(changes(spark, rows[::2]).repartition(8))), path, "deal_id", 4)
    merged = incremental.merge_deal_history(spark, path, changes(spark, rows[1::2]).repartition(8), buckets=4)
    assert merged.count() == len(rows) and len(merged.inputFiles()) == 4


def test_a_merge_passes_once_over_the_touched_buckets(spark, scratch, monkeypatch):
    """No join parts the keys of the batch from the other keys of their buckets."""
    plans, replace = [], incremental._replace_buckets

    def seen(session, path, rows, *more):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        replace(session, path, rows, *more)

    monkeypatch.setattr(incremental, "_replace_buckets", seen)
    incremental.write_bucketed(marts.dim_deal_history(staging.stg_deal_changes(changes(spark, EARLIER))), f"{scratch}/history", "deal_id", 1)
    merged = incremental.merge_deal_history(spark, f"{scratch}/history", changes(spark, LATER), buckets=1)
    rebuilt = marts.dim_deal_history(staging.stg_deal_changes(changes(spark, EARLIER + LATER)))
    assert spark_rows(merged.select(rebuilt.columns)) == spark_rows(rebuilt)
    assert len(plans) == 1 and "Join" not in plans[0]
