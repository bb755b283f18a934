import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerframe.functions import rules
from ledgerframe.functions.dates import months_between_boundaries
from ledgerframe.operators import analytics, kpis

from builders import make


def test_dpd_buckets(spark):
    lo = make(spark, "loans", [dict(days_past_due=v) for v in (-1, 0, 29, 30, 60, 90, None)])
    got = [r.b for r in lo.select(rules.dpd_bucket().alias("b")).collect()]
    assert got == ["Unknown", "Current", "1-29 DPD", "30-59 DPD", "60-89 DPD", "90+ DPD", "Unknown"]


def test_tenure_counts_month_boundaries(spark):
    c = make(spark, "customers", [dict(account_open_date=dt.date(2026, 1, 31))])
    assert c.select(months_between_boundaries("account_open_date", "2026-02-01").alias("t")).first().t == 1


def test_ldr_band_edges(spark):
    rows = [(Decimal(v), Decimal("100.00")) for v in ("69.00", "70.00", "80.00", "81.00")]
    df = spark.createDataFrame(rows, "n decimal(28,2), d decimal(28,2)")
    got = [r.s for r in df.select(kpis.band_status(F.col("n"), F.col("d"), rules.LDR_LOW, rules.LDR_HIGH,
                                                   "below", "within", "above").alias("s")).collect()]
    assert got == ["below", "within", "within", "above"]


def test_high_utilization_threshold_is_strict(spark):
    cards = make(spark, "credit_cards", [dict(utilization_rate=Decimal(v) if v else None)
                                         for v in ("0.8000", "0.8001", None)])
    cust = make(spark, "customers", [dict(customer_id="CU1")])
    got = kpis.high_utilization_alerts(cards, cust, "2026-03-31").collect()
    assert [r.utilization_pct for r in got] == [80.01]


def test_quartiles_with_ties(spark):
    perf = make(spark, "branch_performance", [
        dict(branch_id=b, report_month="2026-01", deposit_attainment=Decimal(a))
        for b, a in [("B1", "1.2"), ("B2", "1.1"), ("B3", "1.1"), ("B4", "0.9"), ("B5", "0.8")]
    ])
    got = {r.branch_id: r for r in kpis.branch_quartiles(perf, "2026-03-31").collect()}
    sizes = sorted([r.performance_quartile for r in got.values()])
    assert sizes == [1, 1, 2, 3, 4]
    assert got["B2"].performance_percentile == got["B3"].performance_percentile == 0.25


def test_npl_definitions_differ_by_report(spark):
    loans = make(spark, "loans", [
        dict(loan_status="Current", outstanding_balance=Decimal("900.00")),
        dict(loan_status="Default", outstanding_balance=Decimal("100.00"), is_npl=True),
        dict(loan_status="Paid Off", outstanding_balance=Decimal("1000.00")),
    ])
    assert kpis.npl_by_product(loans).first().npl_ratio_pct == 5.0
    assert analytics.portfolio_totals(loans).first().npl_pct_by_count == 50.0


def test_detection_rates(spark):
    flags = make(spark, "risk_fraud_flags", [dict(investigation_status=s) for s in
                                             ("Confirmed Fraud", "Confirmed Fraud", "False Positive", "Pending")])
    r = analytics.detection_method_effectiveness(flags).first()
    assert (r.precision_pct, r.fp_status_pct, r.fp_complement_pct) == (50.0, 25.0, 50.0)
    assert r.high_fp and not r.meets_target


def test_rolling_volume_steps_over_missing_months(spark):
    cust = make(spark, "customers", [dict(customer_id="CU1")])
    txns = make(spark, "bank_transactions", [dict(transaction_date=dt.date(2025, 1, 5)),
                                             dict(transaction_date=dt.date(2025, 3, 5))])
    rows = {r.report_month: r for r in kpis.rolling_volume_by_region(txns, cust).collect()}
    assert rows["2025-03"].prior_month_volume == Decimal("100.00")
