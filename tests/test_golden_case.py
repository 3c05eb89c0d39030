"""A small hand-worked CRM case with the expected facts written out literally."""

import datetime as dt

from pyspark.sql import functions as F

from crmlake.functions import surrogate_key
from crmlake.plans.warehouse import Warehouse
from crmlake.sources.raw import RAW_COLUMNS

# Made-up CRM rows for the test: three users, two deals, four activities.
USERS = [
    ("1", " Ann Lee ", " ANN@Example.com ", "2024-01-10T00:00:00"),
    ("2", "Bo Chen", "bo@example.com", "2024-01-01T00:00:00"),
    ("3", "   ", "ghost@example.com", "2024-01-01T00:00:00"),
]
DEAL_CHANGES = [
    ("100", "2024-01-01T23:00:00", "add_time", "2024-01-01T23:00:00"),
    ("100", "2024-01-02T01:00:00", "USER_ID", " 1 "),
    ("100", "2024-01-03T09:00:00", "stage_id", "1"),
    ("100", "2024-01-05T09:00:00", "stage_id", "1"),
    ("100", "2024-01-12T09:00:00", "lost_reason", "2"),
    ("200", "2024-01-04T08:00:00", "stage_id", "9"),
    ("200", "2024-01-06T08:00:00", "add_time", "2024-01-02T08:00:00"),
    ("200", "2024-01-07T08:00:00", "stage_id", "10"),
    ("200", "2024-01-08T08:00:00", "value", "500"),
]
ACTIVITY = [
    ("7", " Meeting ", "1", "100", "True", "2024-01-01T12:00:00"),
    ("7", "sc_2", "1", "100", "False", "2024-01-03T09:00:00"),
    ("8", "follow_up", "1", "100", "TRUE", "2024-02-01T00:00:00"),
    ("9", "webinar", "2", "999", "True", "2024-01-05T00:00:00"),
]
ACTIVITY_TYPES = [
    ("1", "Sales Call 1", "Yes", "meeting"),
    ("2", "Sales Call 2", "Yes", "sc_2"),
    ("3", "Follow Up Call", "No", "follow_up"),
    ("4", "After Close Call", "Yes", "after_close_call"),
]
STAGES = [(str(i), f"Stage {i}") for i in range(1, 10)]
FIELDS = [
    ("13", "add_time", "Deal created", None),
    ("3", "user_id", "Owner", None),
    ("10", "stage_id", "Stage", '[{"id":"1","label":"Stage 1"}]'),
    ("23", "lost_reason", "Lost reason", '[{"id":"1","label":"Customer Not Ready"},{"id":"2","label":"Pricing Issues"}]'),
]


def _warehouse(spark, scratch, users=USERS):
    rows = {
        "users": users,
        "deal_changes": DEAL_CHANGES,
        "activity": ACTIVITY,
        "activity_types": ACTIVITY_TYPES,
        "stages": STAGES,
        "fields": FIELDS,
    }
    raw = {
        t: spark.createDataFrame(r, ", ".join(f"{c} string" for c in RAW_COLUMNS[t]))
        for t, r in rows.items()
    }
    return Warehouse(spark, scratch, scratch, raw_tables=raw)


def sk(spark, entity, day):
    ts = dt.datetime.strptime(day, "%Y-%m-%d %H:%M:%S")
    return spark.range(1).select(
        surrogate_key(F.lit(entity).cast("bigint"), F.lit(ts.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz"))
    ).first()[0]


def test_fact_activities_golden(spark, scratch):
    wh = _warehouse(spark, scratch)
    u1 = sk(spark, 1, "2024-01-10 00:00:00")
    u2 = sk(spark, 2, "2024-01-01 00:00:00")
    d0103 = sk(spark, 100, "2024-01-03 09:00:00")
    d0112 = sk(spark, 100, "2024-01-12 09:00:00")
    got = sorted(tuple(r)[:9] for r in wh.fact_activities().collect())
    expected = sorted(
        [
            (7, 0, 100, u1, 1, 1, 1, 1, 1),
            (7, d0103, 100, u1, 1, 2, 0, 2, 1),
            (8, d0112, 100, u1, 1, 3, 1, 3, 2),
            (9, 0, 999, u2, 2, 0, 1, 1, 1),
        ]
    )
    assert got == expected


def test_fact_activities_strict_drops_links_before_first_version(spark, scratch):
    wh = _warehouse(spark, scratch)
    rows = {(r.activity_id, r.is_done): r.user_snapshot_sk for r in wh.fact_activities("strict").collect()}
    assert rows[(7, 1)] == 0 and rows[(7, 0)] == 0
    assert rows[(8, 1)] != 0


def test_fact_deals_golden(spark, scratch):
    wh = _warehouse(spark, scratch)
    u1 = sk(spark, 1, "2024-01-10 00:00:00")
    got = sorted(
        (r.deal_id, r.field_id, r.user_snapshot_sk, r.user_id_event, r.stage_id, r.lost_reason_id,
         r.day_in_pipeline, r.changed_staged_count, r.changed_users_count, r.is_inprogress, r.is_passed, r.is_fail)
        for r in wh.fact_deals().collect()
    )
    expected = sorted(
        [
            (100, "13", 0, None, 0, 0, 0, 0, 0, 0, 0, 0),
            (100, "3", u1, 1, 0, 0, 1, 0, 1, 0, 0, 0),
            (100, "10", 0, None, 1, 0, 2, 1, 1, 1, 0, 0),
            (100, "10", 0, None, 1, 0, 4, 2, 1, 1, 0, 0),
            (100, "23", 0, None, 0, 2, 11, 2, 1, 0, 0, 1),
            (200, "10", 0, None, 9, 0, None, 1, 0, 1, 0, 0),
            (200, "13", 0, None, 0, 0, 4, 1, 0, 0, 0, 0),
            (200, "10", 0, None, 0, 0, 5, 2, 0, 0, 1, 0),
            (200, "", 0, None, 0, 0, 6, 2, 0, 0, 0, 0),
        ]
    )
    assert got == expected


def test_versioned_user_duplicates_rows_in_default_mode(spark, scratch):
    # Made-up older version of user 1 for the test.
    users = USERS + [("1", "Ann Lee", "ann.old@example.com", "2024-01-02T00:00:00")]
    wh = _warehouse(spark, scratch, users)
    facts = wh.fact_activities().collect()
    assert len(facts) == 5
    assert max(r.user_total_activity_count for r in facts if r.user_id == 1) == 4
    assert wh.fact_deals().count() == 10
    assert wh.fact_activities("strict").count() == 4
    assert wh.fact_deals("strict").count() == 9
