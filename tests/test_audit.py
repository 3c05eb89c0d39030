"""Changes in words and in numbers, row checks and models, on small rows made up for the tests."""

import collections
import datetime as dt
import random

import pytest

from crmlake.plans import audit, models, quality, reports
from crmlake.sources.raw import raw_schema
from tests.helpers import rows_of_records, spark_rows

START = dt.datetime(2025, 1, 1)


def day(n):
    return None if n is None else START + dt.timedelta(days=n)


def test_changes_count_repeated_rows(spark):
    rnd = random.Random(4)

    def rows():
        return [(rnd.choice(["1", "2", "3", "4", "5", None]), rnd.choice(["a", "", None])) for _ in range(12)]

    for old, new in [(rows(), rows()), ([], rows()), (rows(), []), ([], []), ([("1", "a")] * 3, [("1", "a")])]:
        a, b = collections.Counter(old), collections.Counter(new)
        ids = [{k for k, _ in side if k is not None} for side in (old, new)]
        changed = {k for k, _ in (a - b) + (b - a)} & ids[0] & ids[1]
        expected = ("stages", (b - a).total(), (a - b).total(), len(ids[1] - ids[0]), len(ids[0] - ids[1]), len(changed), a != b)
        frames = [spark.createDataFrame(side, raw_schema("stages")) for side in (old, new)]
        assert [tuple(r) for r in audit.table_changes(*frames, "stages").collect()] == [expected]


def test_audit_log_is_the_same_when_a_busy_deal_is_split(spark):
    rnd = random.Random(5)
    changes = [
        (rnd.choice([1, 1, 1, 2, None]), START + dt.timedelta(hours=rnd.randrange(9)), rnd.choice(["user_id", "stage_id", "note"]), rnd.choice(["1", "2", "x", None]))
        for _ in range(150)
    ]
    log = spark.createDataFrame(changes, "deal_id long, change_time timestamp_ntz, field_key string, change_value string")
    fields = [("stage_id", "Stage", "1", "New"), ("stage_id", "Stage", "2", None), ("stage_id", "A stage", "1", "Fresh"), ("user_id", "Owner", "2", "No user")]
    fields = spark.createDataFrame(fields, "field_key string, field_display_name string, option_id string, option_label string")
    users = spark.createDataFrame([(1, "Old", 0), (1, "Ann", 1), (3, "Bo", 1)], "user_id long, user_name string, is_current int")
    words = {("stage_id", "1"): "Fresh", ("user_id", "1"): "Ann"}
    expected, before = [], {}
    for deal, time, key, value in sorted(changes, key=lambda c: (c[1], c[3] is not None, c[3] or "")):
        new = words.get((key, value), value)
        name = {"stage_id": "A stage", "user_id": "Owner"}.get(key, key)
        expected.append((deal, time, name, before.get((deal, key)) if deal else None, new))
        before[deal, key] = new
    for threshold in (2_000_000, 3):
        assert spark_rows(audit.readable_audit_log(log, fields, users, threshold=threshold)) == rows_of_records(expected)


def test_each_broken_rule_is_a_reason(spark):
    good = ("1", "call", "7", "5", "True", "2025-01-01T00:00:00")
    rows = [good, (" ", *good[1:]), (None, "call", None, "x", None, "soon"), ("1", "call", "9", None, "True", good[5]), ("9" * 30, *good[1:])]
    users = spark.createDataFrame([("07", None, None, None), (None, None, None, None), ("z", None, None, None)], raw_schema("users"))
    found = quality.activity_rule_breaks(spark.createDataFrame(rows, raw_schema("activity")), users).collect()
    assert sorted(tuple(r["reasons"]) for r in found) == [
        (), ("bad_integer",), ("missing_activity_id",), ("missing_activity_id", "missing_owner", "bad_integer", "bad_timestamp"), ("unknown_owner",)
    ]


def test_broken_histories_are_counted(spark):
    users = [(1, "a", 0, 2, 0), (1, "a", 3, None, 1), (2, "b", 5, 4, 0), (3, "c", 0, None, 0), (4, "d", 0, None, 1)]
    users = [(i, n, n, day(a), day(b), c) for i, n, a, b, c in users]
    users = spark.createDataFrame(users, "user_id long, user_name string, email string, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current int")
    events = "field_key string, add_time_event timestamp_ntz, stage_id_event int, user_id_event int, lost_reason_id_event int"
    deals = spark.createDataFrame([], f"deal_id long, {events}, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current int")
    found = {(r["dimension"], r["rule"]): r["violations"] for r in reports.history_integrity_report(users, deals).collect()}
    rules = ["not_one_current", "current_mismatch", "gap_or_overlap", "negative_interval"]
    assert found == dict(zip([("dim_users", r) for r in rules], [2, 1, 1, 1])) | {("dim_deal_history", r): 0 for r in rules}


def test_days_far_from_a_users_usual_volume(spark):
    rows = [(1, n, 10 + n % 3) for n in range(21)] + [(1, 30, 40), (1, 31, 1), (2, 1, 1), (2, 2, 1), (2, 3, 4), (None, 1, 9)]
    daily = spark.createDataFrame([(u, day(n).date(), c) for u, n, c in rows], "user_id long, activity_date date, activities long")
    found = {(r["user_id"], r["activities"]): r["robust_z"] for r in models.activity_volume_anomalies(daily).collect()}
    assert found == {(1, 40): pytest.approx(0.6745 * 29), (1, 1): pytest.approx(0.6745 * -10)}


def test_chance_to_win_follows_the_moves(spark):
    # Of four deals in stage 1, one is lost there and three reach stage 2; of these one wins, one is lost, one is open.
    paths = {1: ([1], "lost"), 2: ([1, 2, 10], "won"), 3: ([1, 2], "lost"), 4: ([1, 2], "open")}
    history = [(d, "stage_id", None, s, None, None, day(n)) for d, (stages, _) in paths.items() for n, s in enumerate(stages)]
    events = "field_key string, add_time_event timestamp_ntz, stage_id_event int, user_id_event int, lost_reason_id_event int"
    history = spark.createDataFrame(history, f"deal_id long, {events}, valid_from timestamp_ntz")
    outcomes = spark.createDataFrame([(d, o, stages[-1]) for d, (stages, o) in paths.items()], "deal_id long, outcome string, stage_id int")
    found = {(r["stage_id"], r["observed_moves"], round(r["win_probability"], 9)) for r in models.stage_win_probability(history, outcomes).collect()}
    assert found == {(1, 4, 0.375), (2, 2, 0.5)}


def test_texts_joined_for_comparison_stay_distinct(spark):
    pairs = [("ab", ""), ("a", "b"), (None, "ab"), ("", "ab"), ("ab", None), ("1,2:", "x"), ("1", ",2:x"), (None, None), ("-", None)]
    rows = spark.createDataFrame(pairs, "a string, b string")
    assert rows.select(audit.one_text(["a", "b"])).distinct().count() == len(pairs)
