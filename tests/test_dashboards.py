"""Dashboard datasets, scorecard and approximate reports on hand-made rows and against exact figures."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from ledgerframe.plans import dashboards, jobs
from ledgerframe.sources.mart import Mart

from builders import make


@pytest.fixture(scope="module")
def mart(spark):
    """Two customers, two branches and a handful of facts."""
    D = Decimal
    return Mart(
        customers=make(spark, "customers", [dict(customer_id="CU1", risk_tier=1, credit_score=700), dict(customer_id="CU2", risk_tier=5, credit_score=600, region="West")]),
        branches=make(spark, "branches", [dict(branch_id="BR1"), dict(branch_id="BR2", region="West", branch_type="In-Store")]),
        bank_transactions=make(spark, "bank_transactions", [dict(amount=D(300)), dict(amount=D(100), customer_id="CU2", channel="Branch"), dict(amount=D(50), status="Failed")]),
        loans=make(spark, "loans", [dict(outstanding_balance=D(900)), dict(outstanding_balance=D(100), customer_id="CU2", is_npl=True, days_past_due=95, loan_status="90+ DPD")]),
        credit_cards=make(spark, "credit_cards", [dict(utilization_rate=D("0.05")), dict(customer_id="CU2", utilization_rate=D("0.95"))]),
        branch_performance=make(spark, "branch_performance", [
            dict(branch_id="BR1", actual_deposits=D(120)), dict(branch_id="BR2", region="West", actual_deposits=D(60)),
            dict(branch_id="BR1", report_month="2025-12", actual_deposits=D(80), new_accounts_opened=7)]),
        risk_fraud_flags=make(spark, "risk_fraud_flags", [dict(investigation_status="Confirmed Fraud", loss_amount=D(40)), dict(customer_id="CU2")]))


def rows(df, key):
    return {r[key]: r for r in df.collect()}


def test_executive_datasets(mart):
    got = dashboards.executive_datasets(mart)
    head = got["headline"].first()
    assert (head.total_deposits, head.total_loan_balance) == (400, 1000)
    assert head.npl_ratio == pytest.approx(0.1) and head.loan_to_deposit_ratio == pytest.approx(2.5) and head.digital_adoption_rate == pytest.approx(0.5)
    months = rows(got["monthly_deposits_vs_target"], "report_month")
    assert (months["2026-01"].actual_deposits, months["2026-01"].deposit_target, months["2025-12"].actual_deposits) == (180, 200, 80)
    assert rows(got["attainment_by_region"], "region")["South"].deposit_attainment == pytest.approx(1.0)
    assert {r.risk_tier: r["customer_count"] for r in got["tier_distribution"].collect()} == {1: 1, 5: 1}


def test_branch_datasets(mart):
    got = dashboards.branch_datasets(mart, "2026-01", "2026-01")
    ranking = rows(got["branch_ranking"], "branch_id")
    assert (ranking["BR1"].attainment_rank, ranking["BR2"].attainment_rank) == (1, 2)
    assert {r.region: r.new_accounts for r in got["new_accounts_by_region"].collect()} == {"South": 1, "West": 1}
    assert {r.branch_type: r.operating_expenses for r in got["opex_vs_revenue_by_type"].collect()} == {"Full Service": 10, "In-Store": 10}
    assert got["branch_monthly_trend"].count() == 2


def test_customer_datasets(spark, mart):
    assigned = spark.createDataFrame([("CU1", 1, "b"), ("CU2", 0, "a")], "customer_id string, cluster int, cluster_label string")
    got = dashboards.customer_datasets(mart, mart, assigned, {"customers.region": "West"})
    head = got["headline"].first()
    assert (head.active_customers, head.avg_credit_score, head.high_util_rate, head.digital_adoption_rate) == (1, 600, 1, 0)
    assert [(r.cluster, r["count"], r.avg_risk_tier) for r in got["cluster_summary"].collect()] == [(0, 1, 5)]
    assert [(r.utilization_bucket, r.cards) for r in got["utilization_histogram"].collect()] == [(10, 1)]
    assert [r.customer_id for r in got["income_score_sample"].collect()] == ["CU2"]


def test_feed_has_one_row_per_measure(mart):
    feed = dashboards.as_feed({"tiers": dashboards.executive_datasets(mart)["monthly_deposits_vs_target"]}).collect()
    assert {(r.grain, r.measure, r.value) for r in feed} == {
        ('{"report_month":"2026-01"}', "actual_deposits", 180.0), ('{"report_month":"2026-01"}', "deposit_target", 200.0),
        ('{"report_month":"2025-12"}', "actual_deposits", 80.0), ('{"report_month":"2025-12"}', "deposit_target", 100.0)}


def test_approximate_reports_are_close(spark, sf001):
    m = jobs.cleaned(spark, sf001, "bank_transactions", "customers")
    exact = m.bank_transactions.where("status = 'Completed'").groupBy(F.date_format("transaction_date", "yyyy-MM").alias("month")).agg(
        F.countDistinct("customer_id").alias("customers"), F.count("*").alias("n")).collect()
    got = rows(jobs.monthly_active_customers_approx(spark, sf001), "month")
    assert len(got) == len(exact)
    assert all(abs(got[r.month].active_customers - r.customers) <= 0.05 * r.customers and got[r.month].txn_count == r.n for r in exact)
    incomes = {}
    for r in m.customers.where("annual_income is not null").orderBy("annual_income").collect():
        incomes.setdefault(r.customer_segment, []).append(r.annual_income)
    for segment, r in rows(jobs.income_quantiles_approx(spark, sf001), "customer_segment").items():
        values = incomes[segment]
        assert r.n == len(values)
        for name, share in dict(q25=0.25, q50=0.5, q75=0.75, q97=0.97).items():
            assert min(abs(i - share * r.n) for i, v in enumerate(values, 1) if v == r[name]) <= 0.01 * r.n + 1
