"""Splitting hot keys into time buckets changes nothing in the results."""

import pytest

from crmlake.plans import history, marts, reports
from crmlake.plans.warehouse import Warehouse
from crmlake.session import write_table
from tests.helpers import spark_rows


@pytest.fixture(scope="module")
def pair(spark, data_dir):
    folder = f"{data_dir}/odd"
    plain = Warehouse(spark, folder, f"{folder}-unused", threshold=10**12)
    split = Warehouse(spark, folder, f"{folder}-unused", threshold=3)
    return plain, split


def _facts(wh, user_match):
    return marts.fact_activities(
        wh.stg_activities,
        marts.dim_users(wh.stg_users, threshold=wh.threshold),
        marts.dim_deal_history(wh.stg_deal_changes, threshold=wh.threshold),
        wh.dim_activity_types(),
        user_match=user_match,
        threshold=wh.threshold,
    )


@pytest.mark.parametrize("user_match", ["interval_or_current", "strict"])
def test_fact_activities_same_when_split(pair, user_match):
    plain, split = pair
    assert spark_rows(_facts(plain, user_match)) == spark_rows(_facts(split, user_match))


def test_deal_history_reports_same_when_split(pair):
    plain, split = pair
    a = marts.dim_deal_history(plain.stg_deal_changes, threshold=plain.threshold)
    b = marts.dim_deal_history(split.stg_deal_changes, threshold=split.threshold)
    assert spark_rows(a) == spark_rows(b)
    assert spark_rows(history.dense_deal_history(a, threshold=10**12)) == spark_rows(
        history.dense_deal_history(b, threshold=3)
    )
    assert spark_rows(marts.deal_metrics(a, threshold=10**12)) == spark_rows(marts.deal_metrics(b, threshold=3))
    assert spark_rows(reports.stage_regressions(a, threshold=10**12)) == spark_rows(
        reports.stage_regressions(b, threshold=3)
    )
    assert spark_rows(reports.owner_handover_counts(a, threshold=10**12)) == spark_rows(
        reports.owner_handover_counts(b, threshold=3)
    )


def test_outcomes_and_field_history_same_when_split(pair, scratch):
    plain, _ = pair
    dim = marts.dim_deal_history(plain.stg_deal_changes)
    dense = write_table(history.dense_deal_history(dim, keep_events=True), f"{scratch}/dense")
    changes = write_table(plain.stg_deal_changes, f"{scratch}/changes")
    for scan, table in ((history.deal_outcomes, dense), (history.deal_field_history, changes)):
        assert spark_rows(scan(table, threshold=10**12)) == spark_rows(scan(table, threshold=3))
