"""Physical plans stay on the JVM (no Python UDF nodes), have no Cartesian products, and push
date filters into the Parquet scan."""

import pytest

from ledgerframe.plans import jobs

REPORTS = ["delinquency_by_product_region", "segment_summary", "state_risk_heatmap", "customer_360",
           "rolling_volume_by_region", "kpi_financial", "kpi_time_intelligence", "check_foreign_keys",
           "customer_recent_transactions", "income_histogram", "kpi_slice", "deposit_forecast_by_region"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_udf_or_cartesian_product(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plans {node}"


def test_date_window_reaches_the_scan(spark, sf0001):
    plan = _plan(jobs.fraud_trend(spark, sf0001))
    assert "PushedFilters: [IsNotNull(flag_date), GreaterThan(flag_date" in plan


def test_report_reads_only_the_columns_it_needs(spark, sf0001):
    plan = _plan(jobs.cost_to_income_by_region(spark, sf0001))
    assert "ReadSchema: struct<actual_deposits:decimal(18,2),operating_expenses:decimal(18,2),region:string" in plan \
        or "ReadSchema: struct<report_month:string,actual_deposits" in plan
