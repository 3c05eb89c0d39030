"""Analyses of deals against plain Python and hand-worked tables, on rows made up for the tests."""

import collections
import datetime as dt
import itertools
import random

import pytest

from crmlake.operators.spelling import one_edit_pairs
from crmlake.plans import deal_analysis
from tests.helpers import rows_of_records, spark_rows

DAY = dt.timedelta(days=1)
START = dt.datetime(2025, 1, 1)


def test_curve_counts_open_deals_while_they_are_observed(spark):
    rows = [("won", 2), ("lost", 2), ("open", 3), ("won", 5), ("open", 9), ("won", -1)]
    end = START + 100 * DAY
    table = [(o, end - d * DAY if o == "open" else START, None if o == "open" else d) for o, d in rows] + [("won", None, 4)]
    outcomes = spark.createDataFrame(table, "outcome string, created_at timestamp_ntz, days_to_close long")
    found = [tuple(r) for r in deal_analysis.time_to_close_curve(outcomes, end).collect()]
    # Five deals; two close after 2 days; the one open for 3 days leaves; one of two closes after 5.
    assert found == [(2, 5, 1, 1, pytest.approx(0.6), pytest.approx(0.2)), (5, 2, 1, 0, pytest.approx(0.3), pytest.approx(0.5))]
    assert deal_analysis.time_to_close_curve(outcomes.limit(0), end).count() == 0


def test_responsibility_changes_with_the_owner_and_their_name(spark):
    rnd = random.Random(6)
    dense, users = [], []
    for key, rows, values in ((range(8), dense, lambda: (rnd.choice([1, 2]), rnd.choice([None, 1, 2, 3, 9]))), (range(1, 4), users, lambda: (rnd.choice("ab"), rnd.choice("xy")))):
        for k in key:
            times = sorted(START + rnd.randrange(12) * DAY for _ in range(rnd.randrange(1, 6)))
            rows += [(k, *values(), a, b) for a, b in zip(times, [*times[1:], None])]
    rows = [(None, 1, 1, START, None), *dense]
    found = deal_analysis.deal_responsibility_history(
        spark.createDataFrame(rows, "deal_id long, stage_id int, owner_id int, valid_from timestamp_ntz, valid_to timestamp_ntz"),
        spark.createDataFrame(users, "user_id long, user_name string, email string, valid_from timestamp_ntz, valid_to timestamp_ntz"),
    )

    def at(table, key, time):
        return next((r[1:3] for r in table if r[0] == key and r[3] <= time and (r[4] is None or time < r[4])), None)

    expected = []
    for deal in range(8):
        before = None
        for time in (START + d * DAY for d in range(13)):
            if state := at(dense, deal, time):
                now = (*state, *(at(users, state[1], time) or (None, None)))
                if now != before:
                    if before:
                        expected[-1] += (time,)
                    expected.append((deal, *now, time))
                before = now
        expected[-1] += (None,)
    assert spark_rows(found.select("deal_id", "stage_id", "owner_id", "owner_name", "owner_email", "valid_from", "valid_to")) == rows_of_records(expected)


def test_active_deals_of_any_range(spark):
    rnd = random.Random(8)
    acts = [(rnd.randrange(3000), START + rnd.randrange(60) * DAY) for _ in range(5000)] + [(None, START)]
    sketches = deal_analysis.daily_deal_sketches(spark.createDataFrame(acts, "deal_id long, activity_timestamp timestamp_ntz"))
    ranges = [(START.date(), (START + n * DAY).date()) for n in (0, 6, 59)] + [(dt.date(2030, 1, 1), dt.date(2030, 1, 2))]
    found = deal_analysis.active_deals(sketches, spark.createDataFrame(ranges, "first_day date, last_day date")).collect()
    assert len(found) == 4
    for first, last, n in found:
        exact = len({d for d, t in acts if d is not None and first <= t.date() <= last})
        assert abs(n - exact) <= max(2, 0.05 * exact)


def test_months_and_quarters():
    found = deal_analysis.months_and_quarters(dt.date(2025, 1, 1), dt.date(2026, 6, 30))
    assert len(found) == 18 + 6 + 1
    assert {(dt.date(2025, 2, 1), dt.date(2025, 2, 28)), (dt.date(2025, 10, 1), dt.date(2025, 12, 31))} <= set(found)


def test_sequences_before_a_win(spark):
    rnd = random.Random(9)
    outcomes = [(d, rnd.choice(["won", "lost", "open"]), START + rnd.randrange(3, 9) * DAY) for d in range(40)]
    acts = [(rnd.randrange(40), rnd.choice(["call", "mail", "demo", None]), rnd.choice([1, 1, 0]), START + rnd.randrange(9) * DAY) for _ in range(220)]
    found = deal_analysis.winning_activity_sequences(
        spark.createDataFrame(outcomes, "deal_id long, outcome string, closed_at timestamp_ntz"),
        spark.createDataFrame(acts + acts[:9], "deal_id long, activity_type_label string, is_done int, activity_timestamp timestamp_ntz"),
        min_support=0.2,
    )
    counts = collections.defaultdict(lambda: [0, 0])
    for deal, outcome, closed_at in outcomes:
        mine = [(t, label) for d, label, done, t in acts if d == deal and done and label and t < closed_at]
        chains = {(a[1], b[1], None) for a, b in itertools.product(mine, repeat=2) if a[0] < b[0]}
        chains |= {(a[1], b[1], c[1]) for a, b, c in itertools.product(mine, repeat=3) if a[0] < b[0] < c[0]}
        for chain in chains if outcome != "open" else ():
            counts[chain][0] += outcome == "won"
            counts[chain][1] += 1
    won = sum(o == "won" for _, o, _ in outcomes)
    assert spark_rows(found) == rows_of_records((*c, w, n, w / n) for c, (w, n) in counts.items() if w >= 0.2 * won and w)


def test_sequences_of_three_keep_no_time_for_each_deal(spark, capsys):
    """Each deal has up to as many as the cube of the number of types."""
    outcomes = spark.createDataFrame([(1, "won", START)], "deal_id long, outcome string, closed_at timestamp_ntz")
    acts = spark.createDataFrame([(1, "call", 1, START)], "deal_id long, activity_type_label string, is_done int, activity_timestamp timestamp_ntz")
    deal_analysis.winning_activity_sequences(outcomes, acts).explain("extended")
    grouped = [line for line in capsys.readouterr().out.splitlines() if "Aggregate [" in line and "min(" in line]
    assert any("AS second_type" in line for line in grouped)
    assert not any("AS third_type" in line for line in grouped)


def test_every_single_typing_error_is_found(spark):
    rnd = random.Random(10)
    texts = ["", "a", "é", None] + ["".join(rnd.choices("abé", k=rnd.randrange(1, 6))) for _ in range(120)]

    def edits(s):
        return {s[:i] + c + s[j:] for i in range(len(s) + 1) for j in (i, i + 1) for c in ("", *"abé") if j <= len(s)}

    known = {t for t in texts if t is not None}
    expected = {(min(s, t), max(s, t)) for s in known for t in edits(s) & known if s != t}
    assert {tuple(r) for r in one_edit_pairs(spark.createDataFrame([(t,) for t in texts], "t string"), "t").collect()} == expected


def test_remainders_are_never_broadcast(spark, capsys):
    pairs = one_edit_pairs(spark.createDataFrame([("ann",), ("anm",)], "t string"), "t")
    assert pairs.count() == 1
    pairs.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_misspelt_emails_of_different_users(spark):
    rows = [(1, "ann@x.org"), (1, "an@x.org"), (2, "ann@x.org"), (3, "amn@x.org"), (3, "amn@x.org"), (4, None), (None, "anm@x.org")]
    found = deal_analysis.misspelt_user_emails(spark.createDataFrame(rows, "user_id long, email string"))
    assert spark_rows(found) == [
        (1, "an@x.org", 2, "ann@x.org"), (1, "an@x.org", 3, "amn@x.org"), (1, "ann@x.org", 3, "amn@x.org"), (2, "ann@x.org", 3, "amn@x.org")
    ]


def test_revenue_is_weighed_by_stage(spark):
    july, august = dt.date(2026, 7, 9), dt.date(2026, 8, 1)
    forecasts = [(1, 1, july), (2, 2, july), (3, None, july), (4, 1, august), (5, 1, None), (6, 1, july), (7, 9, august)]
    values = [(1, 100.0, "EUR"), (2, 10.0, "EUR"), (3, 1.0, "EUR"), (4, 5.0, None), (5, 7.0, "USD"), (7, 3.0, "USD"), (8, 9.0, "EUR")]
    found = deal_analysis.expected_revenue(
        spark.createDataFrame(forecasts, "deal_id long, stage_id int, forecast_close_date date"),
        spark.createDataFrame(values, "deal_id long, value double, currency string"),
        spark.createDataFrame([(1, 0.5), (2, 0.1), (3, None)], "stage_id int, win_probability double"),
    )
    first = dt.date(2026, 7, 1)
    assert {tuple(r) for r in found.collect()} == {
        (first, "EUR", 3, 111.0, 51.0), (august, None, 1, 5.0, 2.5), (None, "USD", 1, 7.0, 3.5), (august, "USD", 1, 3.0, 0.0)
    }
