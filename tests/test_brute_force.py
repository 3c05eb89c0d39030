"""Reports without reference SQL, checked against plain Python over collected rows."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from crmlake.plans import history, jobs, reports
from crmlake.plans.warehouse import Warehouse


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def wh(request, spark, data_dir, tmp_path_factory):
    folder = f"{data_dir}/{request.param}"
    return Warehouse(spark, folder, str(tmp_path_factory.mktemp("wh")))


def _dense_by_deal(wh):
    rows = wh.dense_with_events().collect()
    key = lambda r: (r.valid_from, r.field_key or "", r.add_time_event or dt.datetime.min,
                     -1 if r.stage_id_event is None else r.stage_id_event,
                     -1 if r.user_id_event is None else r.user_id_event,
                     -1 if r.lost_reason_id_event is None else r.lost_reason_id_event)
    by = defaultdict(list)
    for r in rows:
        by[r.deal_id].append(r)
    for v in by.values():
        v.sort(key=key)
    return by


def test_open_deals_daily_snapshot(wh):
    first, last = dt.date(2025, 1, 1), dt.date(2026, 6, 29)
    got = Counter()
    for r in reports.open_deals_daily_snapshot(wh.dense_deal_history(), first, last).collect():
        got[(r.snapshot_date, r.stage_id)] = r.open_deals
    dense = [r for r in wh.dense_deal_history().collect() if r.deal_id is not None]
    expected = Counter()
    day = first
    while day <= last:
        instant = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        for r in dense:
            if r.valid_from <= instant and (r.valid_to is None or instant < r.valid_to):
                if r.lost_reason_id is None and r.stage_id != 10:
                    expected[(day, r.stage_id)] += 1
        day += dt.timedelta(days=1)
    assert got == expected


def test_deal_outcomes(wh):
    got = {r.deal_id: r for r in wh.deal_outcomes().collect()}
    by = _dense_by_deal(wh)
    assert set(got) == {k for k in by if k is not None}
    for deal, rows in by.items():
        if deal is None:
            continue
        outcome = lambda r: "lost" if r.lost_reason_id is not None else ("won" if r.stage_id == 10 else "open")
        final = outcome(rows[-1])
        assert got[deal].outcome == final
        if final == "open":
            assert got[deal].closed_at is None
        else:
            i = len(rows) - 1
            while i > 0 and outcome(rows[i - 1]) == final:
                i -= 1
            assert got[deal].closed_at == rows[i].valid_from


def test_owner_handover_counts(wh):
    got = {r.deal_id: (r.owner_events, r.distinct_owners, r.handovers)
           for r in reports.owner_handover_counts(wh.dim_deal_history()).collect()}
    for deal, rows in _dense_by_deal(wh).items():
        if deal is None:
            continue
        owners = [r.user_id_event for r in rows if r.user_id_event is not None]
        hand = sum(1 for a, b in zip(owners, owners[1:]) if a != b)
        assert got[deal] == (len(owners), len(set(owners)), hand)


def test_user_identity_clusters(spark, data_dir):
    folder = f"{data_dir}/odd"
    got = {r.user_id: (r.cluster_id, r.cluster_size) for r in jobs.report_user_identity_clusters(spark, folder).collect()}
    users = Warehouse(spark, folder, "unused").stg_users.collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_email = defaultdict(list)
    for u in users:
        find(u.user_id)
        if u.email is not None:
            by_email[u.email].append(u.user_id)
    for ids in by_email.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for u in parent:
        groups[find(u)].append(u)
    expected = {u: (min(g), len(g)) for g in groups.values() for u in g}
    assert got == expected


def test_approximate_reports_within_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    wh = Warehouse(spark, folder, "unused")
    acts = wh.stg_activities.collect()
    exact = defaultdict(set)
    for a in acts:
        if a.user_id is not None and a.deal_id is not None:
            exact[a.user_id].add(a.deal_id)
    approx = {r.user_id: r.approx_deals for r in reports.approx_distinct_deals_per_user(wh.stg_activities).collect()}
    errors = []
    for user, n in approx.items():
        true = len(exact.get(user, ()))
        assert abs(n - true) <= 0.1 * true
        if true:
            errors.append(abs(n - true) / true)
    assert sum(errors) / len(errors) <= 0.02
    sample = reports.sample_activity_audit(wh.stg_activities).count()
    n = len(acts)
    assert abs(sample - 0.01 * n) <= 4 * (0.0099 * n) ** 0.5
    assert sample == reports.sample_activity_audit(wh.stg_activities).count()


def test_estimates_of_distinct_deals_are_close_for_users_with_few(spark):
    acts = [(user, deal) for user, deals in ((1, 3), (2, 300), (3, 1500)) for deal in range(deals)] * 2 + [(3, None), (4, None), (None, 1)]
    rows = spark.createDataFrame(acts, "user_id long, deal_id long")
    found = dict(map(tuple, reports.approx_distinct_deals_per_user(rows).collect()))
    assert found == {1: 3, 2: 300, 3: 1500, 4: 0}
