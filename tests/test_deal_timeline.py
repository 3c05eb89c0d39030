"""Alerts and follow-ups per deal against plain Python, over rows made up for the tests."""

import datetime as dt
import random

from crmlake.plans import incremental
from crmlake.streaming import deal_timeline
from tests.helpers import rows_of_records, spark_rows

START, UNTIL = dt.datetime(2025, 1, 1), dt.datetime(2025, 12, 1)
CHANGES = "deal_id string, change_time string, changed_field_key string, new_value string"
ACTIVITY = "activity_id string, type string, assigned_to_user string, deal_id string, done string, due_to string"
SECOND, DAY = dt.timedelta(seconds=1), dt.timedelta(days=1)


def made_logs():
    rnd = random.Random(4)
    times = [START + d * DAY + s * SECOND for d in (0, 3, 10, 33, 40, 41, 70, 100) for s in (0, 1)]
    changes, acts = [], []
    for deal in [None, *range(1, 13)]:
        for _ in range(rnd.randrange(7)):
            key, value = rnd.choice([("stage_id", rnd.choice([1, 2, 10])), ("user_id", 7), ("user_id", 8), ("lost_reason", 3), ("title", "x")])
            changes.append((deal and str(deal), rnd.choice(times), key, str(value)))
        for _ in range(rnd.randrange(5)):
            acts.append((str(rnd.randrange(50)), "call", "7", deal and str(deal), rnd.choice(["True", "False"]), rnd.choice(times)))
    return changes + changes[:3], acts + acts[:3]


def order(change):
    """The deal history's order: time, key, then the typed values with missing ones first."""
    _, time, key, value = change
    return time, key, *((key == k, int(value) if key == k else 0) for k in ("stage_id", "user_id", "lost_reason"))


def alerts_by_hand(changes, acts):
    found = []
    for deal in {c[0] for c in changes} | {a[3] for a in acts}:
        signs = sorted({c[1] for c in changes if c[0] == deal} | {a[5] for a in acts if a[3] == deal})
        for sign, following in zip(signs, [*signs[1:], None]):
            alert = sign + 30 * DAY
            state = {c[2]: c[3] for c in sorted((c for c in changes if c[0] == deal and c[1] <= alert), key=order)}
            silent = following is None or following >= alert
            if deal and silent and alert <= UNTIL and state and "lost_reason" not in state and state.get("stage_id") != "10":
                stage, owner = state.get("stage_id"), state.get("user_id")
                found.append((int(deal), sign, alert, stage and int(stage), owner and int(owner)))
    return rows_of_records(found)


def followups_by_hand(changes, acts):
    found = []
    for act in acts:
        if act[3] and act[4] == "True":
            moves = [c for c in sorted(changes, key=order) if c[0] == act[3] and c[2] == "stage_id" and act[5] < c[1] <= act[5] + 7 * DAY]
            found.append((int(act[0]), int(act[3]), 7, "call", act[5], *((moves[0][1], int(moves[0][3])) if moves else (None, None))))
    return rows_of_records(found)


def tables(spark, changes, acts):
    text = lambda row: tuple(v.isoformat() if isinstance(v, dt.datetime) else v for v in row)
    return spark.createDataFrame([text(c) for c in changes], CHANGES), spark.createDataFrame([text(a) for a in acts], ACTIVITY)


FOLLOWUP_COLUMNS = ["activity_id", "deal_id", "user_id", "activity_type_label", "activity_timestamp", "moved_at", "new_stage_id"]


def test_results_equal_a_plain_search(spark):
    changes, acts = made_logs()
    events = deal_timeline.timeline(*tables(spark, changes, acts))
    assert spark_rows(deal_timeline.inactivity_alerts(events, UNTIL)) == alerts_by_hand(changes, acts)
    assert spark_rows(deal_timeline.activity_followups(events).select(FOLLOWUP_COLUMNS)) == followups_by_hand(changes, acts)


def test_followups_look_at_each_event_once(spark, capsys):
    """A frame that ends with the last row is read again for every row of the deal."""
    deal_timeline.activity_followups(deal_timeline.timeline(*tables(spark, *made_logs()))).explain()
    plan = capsys.readouterr().out
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan


def test_late_rows_withdraw_alerts(spark, scratch):
    """Rows arrive newest first, in two parts, with a restart in between."""
    changes, acts = made_logs()
    halves = [lambda time: time >= START + 20 * DAY, lambda time: time < START + 20 * DAY]
    for half in halves:
        parts = tables(spark, [c for c in changes if half(c[1])], [a for a in acts if half(a[5])])
        for name, part in zip(("changes", "activity"), parts):
            part.coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")
        deal_timeline.start_deal_results(
            spark, f"{scratch}/changes", f"{scratch}/activity", f"{scratch}/alerts", f"{scratch}/checkpoint",
            lambda events: deal_timeline.inactivity_alerts(events, UNTIL), buckets=2,
        ).awaitTermination()
    found = deal_timeline.read_deal_results(spark, f"{scratch}/alerts")
    assert spark_rows(found.select("deal_id", "silent_since", "alert_at", "stage_id", "owner_id")) == alerts_by_hand(changes, acts)


def test_arriving_rows_are_parsed_once(spark, scratch, monkeypatch):
    """Merges use a trigger's rows several times, so they get them as logged, not as raw text."""
    for name, part in zip(("changes", "activity"), tables(spark, *made_logs())):
        part.coalesce(1).write.parquet(f"{scratch}/{name}")
    read, merge = [], incremental.merge_keys

    def noted(session, path, new_rows, *rest, **options):
        read.extend(new_rows.inputFiles())
        return merge(session, path, new_rows, *rest, **options)

    monkeypatch.setattr(incremental, "merge_keys", noted)
    deal_timeline.start_deal_results(
        spark, f"{scratch}/changes", f"{scratch}/activity", f"{scratch}/alerts", f"{scratch}/checkpoint",
        lambda events: deal_timeline.inactivity_alerts(events, UNTIL), buckets=2,
    ).awaitTermination()
    assert read and all("/alerts_log/" in file for file in read)
