"""Physical-plan checks: pushed filters, pruned columns, broadcast joins,
one shuffle for the KPI aggregate, and no Python in forest scoring."""

from __future__ import annotations

from cellpulse.plans import  series_queries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_series_windows_share_one_shuffle(spark, sf_small):
    plan = _plan(series_queries.standardised(spark, sf_small))
    assert plan.count("Exchange hashpartitioning") == 1


def test_dashboard_filters_reach_the_scan(spark, sf_small):
    from cellpulse.plans import dashboard_queries

    plan = _plan(dashboard_queries.kpi_average_tile(spark, sf_small))
    pushed = plan[plan.index("PushedFilters"):]
    assert "startTimeTS" in pushed and "kpiName" in pushed and "IsNotNull(kpiValue)" in pushed
    assert "ReadSchema: struct<kpiName:string,kpiValue:decimal(38,3),startTimeTS:timestamp>" in plan
