"""SQL text for the cleaned and deduplicated views of the mart, for reference queries written
in portable SQL (run, for instance, by DuckDB over the raw tables registered under their
names). Generated from the declared schemas so the keep-first ordering lists every column.
"""

from __future__ import annotations

from ledgerframe.sources.schemas import TABLES

KEYS = {"customers": "customer_id", "bank_transactions": "transaction_id", "loans": "loan_id",
        "credit_cards": "card_id"}


def dedup_select(table: str) -> str:
    key = KEYS[table]
    rest = [c for c in TABLES[table].names if c not in (key, "created_at")]
    order = ", ".join(["created_at ASC NULLS FIRST"] + [f"{c} ASC NULLS FIRST" for c in rest])
    cols = ", ".join(TABLES[table].names)
    return (f"SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS _rn "
            f"FROM {table}) WHERE _rn = 1")


def dedup_views(*tables: str) -> str:
    """`WITH d_<table> AS (...)` one row per id, nothing imputed."""
    return "WITH " + ",\n".join(f"d_{t} AS ({dedup_select(t)})" for t in tables) + "\n"


def clean_views(*tables: str) -> str:
    """`WITH c_<table> AS (...)` for the cleaned mart (dedup, impute, repair); tables that
    cleaning leaves alone are exposed unchanged as c_<table>."""
    parts = []
    for t in tables:
        if t in KEYS:
            parts.append(f"d_{t} AS ({dedup_select(t)})")
    if "customers" in tables:
        parts.append(
            "s_cust AS (SELECT customer_segment, floor(quantile_cont(credit_score, 0.5)) AS med, "
            "round(sum(annual_income) / count(annual_income), 2) AS inc "
            "FROM d_customers GROUP BY customer_segment)")
        parts.append(
            "c_customers AS (SELECT d.customer_id, d.first_name, d.last_name, "
            "CASE WHEN d.age < 18 THEN 18 WHEN d.age > 100 THEN 100 ELSE d.age END AS age, "
            "d.state, d.region, coalesce(d.occupation, 'Unknown') AS occupation, "
            "coalesce(d.annual_income, s.inc) AS annual_income, "
            "coalesce(d.credit_score, s.med) AS credit_score, d.customer_segment, d.risk_tier, "
            "d.account_open_date, d.is_digital_customer, d.num_products, d.is_active, d.created_at "
            "FROM d_customers d LEFT JOIN s_cust s USING (customer_segment))")
    if "loans" in tables:
        parts.append(
            "s_loan AS (SELECT loan_type, round(sum(interest_rate) / count(interest_rate), 4) AS r "
            "FROM d_loans GROUP BY loan_type)")
        parts.append(
            "c_loans AS (SELECT d.loan_id, d.customer_id, d.loan_type, d.origination_date, d.loan_amount, "
            "abs(d.outstanding_balance) AS outstanding_balance, coalesce(d.interest_rate, s.r) AS interest_rate, "
            "d.term_months, d.loan_status, d.days_past_due, d.is_npl, d.branch_originated, d.created_at "
            "FROM d_loans d LEFT JOIN s_loan s USING (loan_type))")
    if "bank_transactions" in tables:
        parts.append(
            "c_bank_transactions AS (SELECT transaction_id, customer_id, branch_id, transaction_date, "
            "transaction_type, coalesce(channel, 'Unknown Channel') AS channel, amount, status, "
            "is_fraud_flag, currency, created_at, amount > 500000 AS is_outlier_amount FROM d_bank_transactions)")
    if "credit_cards" in tables:
        parts.append("c_credit_cards AS (SELECT * FROM d_credit_cards)")
    for t in tables:
        if t not in KEYS:
            parts.append(f"c_{t} AS (SELECT * FROM {t})")
    return "WITH " + ",\n".join(parts) + "\n"


def ym(col: str) -> str:
    return f"strftime({col}, '%Y-%m')"
