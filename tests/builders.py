"""Small hand-built mart rows for tests. All names, ids and amounts are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerframe.sources.schemas import TABLES

T0 = dt.datetime(2024, 1, 1, 9, 0, 0)

DEFAULTS = {
    "customers": dict(first_name="Ann", last_name="Lee", age=40, state="TX", region="South", occupation="Clerk",
                      annual_income=Decimal("50000.00"), credit_score=700, customer_segment="Mass Market",
                      risk_tier=2, account_open_date=dt.date(2020, 1, 1), is_digital_customer=True,
                      num_products=2, is_active=True, created_at=T0),
    "branches": dict(branch_name="Main", city="Austin", state="TX", region="South", branch_type="Full Service",
                     num_employees=10, open_year=2000, monthly_deposit_target=Decimal("1000.00"), is_active=True,
                     created_at=T0),
    "bank_transactions": dict(customer_id="CU1", branch_id=None, transaction_date=dt.date(2025, 1, 15),
                              transaction_type="Deposit", channel="Mobile App", amount=Decimal("100.00"),
                              status="Completed", is_fraud_flag=False, currency="USD", created_at=T0),
    "loans": dict(customer_id="CU1", loan_type="Auto Loan", origination_date=dt.date(2024, 1, 10),
                  loan_amount=Decimal("1000.00"), outstanding_balance=Decimal("500.00"),
                  interest_rate=Decimal("0.0500"), term_months=36, loan_status="Current", days_past_due=0,
                  is_npl=False, branch_originated=None, created_at=T0),
    "credit_cards": dict(customer_id="CU1", card_type="Standard", credit_limit=Decimal("1000.00"),
                         current_balance=Decimal("100.00"), utilization_rate=Decimal("0.1000"),
                         open_date=dt.date(2022, 1, 1), payment_status="Current", reward_points=0, is_active=True,
                         annual_fee=Decimal("0.00"), created_at=T0),
    "branch_performance": dict(report_month="2026-01", actual_deposits=Decimal("100.00"),
                               deposit_target=Decimal("100.00"), deposit_attainment=Decimal("1.0000"),
                               new_accounts_opened=1, loan_originations=1, operating_expenses=Decimal("10.00"),
                               num_employees=5, revenue_per_employee=None, csat_score=Decimal("4.0"),
                               sla_adherence_rate=Decimal("0.9000"), state="TX", region="South"),
    "risk_fraud_flags": dict(transaction_id="TX1", customer_id="CU1", flag_date=dt.date(2025, 1, 20),
                             flag_category="Card Not Present", flagged_amount=Decimal("100.00"),
                             investigation_status="Pending", loss_amount=Decimal("0.00"),
                             detection_method="Rules Engine", created_at=T0),
}


def make(spark, table: str, rows: list[dict]):
    spec = TABLES[table]
    key = spec.key[0]
    out = []
    for i, r in enumerate(rows):
        full = dict(DEFAULTS[table])
        full[key] = f"{key[:2].upper()}{i}"
        full.update(r)
        out.append(tuple(full.get(c) for c in spec.names))
    return spark.createDataFrame(out, spec.schema)
