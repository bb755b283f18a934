import datetime as dt
from decimal import Decimal

from ledgerframe.operators import cleaning

from builders import T0, make


def test_dedup_keeps_earliest_version_whatever_the_partitioning(spark):
    rows = [
        dict(transaction_id="TX1", created_at=T0 + dt.timedelta(days=2), status="Completed"),
        dict(transaction_id="TX1", created_at=T0, status="Pending"),
        dict(transaction_id="TX1", created_at=T0 + dt.timedelta(days=1), status="Failed"),
        dict(transaction_id="TX2", created_at=T0, amount=Decimal("5.00")),
        dict(transaction_id="TX2", created_at=T0, amount=Decimal("3.00")),
    ]
    df = make(spark, "bank_transactions", rows)
    for parts in (1, 3, 5):
        got = {r.transaction_id: r for r in cleaning.dedup_keep_first(df.repartition(parts), "transaction_id").collect()}
        assert got["TX1"].status == "Pending"
        assert got["TX2"].amount == Decimal("3.00")
        assert len(got) == 2


def test_credit_score_median_is_floored_and_all_null_segment_stays_null(spark):
    c = make(spark, "customers", [
        dict(credit_score=700, customer_segment="A"), dict(credit_score=701, customer_segment="A"),
        dict(credit_score=None, customer_segment="A"),
        dict(credit_score=None, customer_segment="B"),
    ])
    got = {r.customer_id: r for r in cleaning.impute_credit_score(c).collect()}
    assert got["CU2"].credit_score == 700 and got["CU2"]._chg_credit_score
    assert got["CU3"].credit_score is None and not got["CU3"]._chg_credit_score


def test_income_is_the_segment_mean_not_the_median(spark):
    c = make(spark, "customers", [dict(annual_income=Decimal(v) if v else None) for v in ("10", "20", "90", None)])
    got = {r.customer_id: r.annual_income for r in cleaning.impute_annual_income(c).collect()}
    assert got["CU3"] == Decimal("40.00")


def test_boundaries_of_outlier_age_and_balance_repairs(spark):
    t = make(spark, "bank_transactions", [dict(amount=Decimal("500000.00")), dict(amount=Decimal("500000.01"))])
    flags = [r.is_outlier_amount for r in cleaning.flag_large_amounts(t).orderBy("amount").collect()]
    assert flags == [False, True]
    c = make(spark, "customers", [dict(age=17), dict(age=101), dict(age=None), dict(age=50)])
    ages = {r.customer_id: r.age for r in cleaning.clamp_age(c).collect()}
    assert ages == {"CU0": 18, "CU1": 100, "CU2": None, "CU3": 50}
    lo = make(spark, "loans", [dict(outstanding_balance=Decimal("-5.00"))])
    assert cleaning.fix_negative_balances(lo).first().outstanding_balance == Decimal("5.00")
