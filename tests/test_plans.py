"""Physical plans: no row-at-a-time Python, filters reach the scan, joins are planned by size."""

import pytest

from slatewise.plans import catalog, submissions


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clickout_filter_reaches_the_scan(spark, sf001):
    df = catalog.item_ctr(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(action_type), EqualTo(action_type,clickout item)" in plan


def test_one_row_statistics_are_broadcast(spark, sf001):
    plan = plan_of(submissions.popularity_ranking(spark, sf001, 7))
    assert "BroadcastNestedLoopJoin" in plan or "BroadcastExchange" in plan
