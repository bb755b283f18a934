"""Shared business rules of the mart, defined once as Column factories.

Labels compare exactly (case and surrounding spaces count), as the mart's reports do.
Thresholds live in one place so every report and measure agrees on them.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Loan statuses that make a loan non-performing.
NPL_STATUSES = ["90+ DPD", "Default", "Written Off"]
# Transaction types counted as deposits and as withdrawals.
DEPOSIT_TYPES = ["Deposit", "Direct Deposit"]
WITHDRAWAL_TYPES = ["Withdrawal", "ATM Withdrawal"]
# Channel groups; Telephone and unknown channels are in neither.
DIGITAL_CHANNELS = ["Mobile App", "Online Banking"]
PHYSICAL_CHANNELS = ["Branch", "ATM"]

CONFIRMED = "Confirmed Fraud"
FALSE_POSITIVE = "False Positive"
COMPLETED = "Completed"

# Revenue is estimated as 3.2% of branch deposits.
REVENUE_RATE = Decimal("0.032")
# Amounts above this are flagged as outliers.
LARGE_AMOUNT_LIMIT = Decimal("500000.00")
DELINQUENT_DPD = 30
HIGH_RISK_TIER = 4
HIGH_UTILIZATION = Decimal("0.80")

# Targets and thresholds of the scorecards.
NPL_TARGET = Decimal("0.018")
NPL_WARNING = Decimal("0.025")
COST_TO_INCOME_LIMIT = Decimal("0.58")
LDR_LOW = Decimal("0.70")
LDR_HIGH = Decimal("0.80")
ATTAINMENT_GREEN = Decimal("1.05")
ATTAINMENT_AMBER = Decimal("0.90")
CSAT_EXCELLENT = Decimal("4.3")
CSAT_GOOD = Decimal("3.8")
CSAT_FAIR = Decimal("3.0")

# Age range enforced by cleaning.
AGE_MIN = 18
AGE_MAX = 100

# State to region map of the mart.
STATE_REGIONS = {
    "TX": "South", "TN": "South",
    "CA": "West", "AZ": "West",
    "FL": "Southeast", "GA": "Southeast", "NC": "Southeast",
    "NY": "Northeast", "VA": "Northeast", "PA": "Northeast",
    "OH": "Midwest", "IL": "Midwest",
}

# Annual fee by card type.
CARD_FEES = {
    "Standard": Decimal("0"),
    "Rewards": Decimal("95"),
    "Platinum": Decimal("195"),
    "Business": Decimal("150"),
    "Secured": Decimal("35"),
}


def completed(status: str = "status") -> Column:
    return F.col(status) == F.lit(COMPLETED)


def deposit() -> Column:
    return completed() & F.col("transaction_type").isin(DEPOSIT_TYPES)


def withdrawal() -> Column:
    return completed() & F.col("transaction_type").isin(WITHDRAWAL_TYPES)


def digital(channel: str = "channel") -> Column:
    return F.col(channel).isin(DIGITAL_CHANNELS)


def physical(channel: str = "channel") -> Column:
    return F.col(channel).isin(PHYSICAL_CHANNELS)


def active_loan() -> Column:
    """Any loan that is not paid off."""
    return F.col("loan_status") != F.lit("Paid Off")


def open_loan() -> Column:
    """A loan still on the book: neither paid off nor written off."""
    return ~F.col("loan_status").isin("Paid Off", "Written Off")


def npl_from_status() -> Column:
    return F.col("loan_status").isin(NPL_STATUSES)


def delinquent() -> Column:
    return F.col("days_past_due") >= DELINQUENT_DPD


def high_risk() -> Column:
    return F.col("risk_tier") >= HIGH_RISK_TIER


def high_util() -> Column:
    return F.col("utilization_rate") > F.lit(HIGH_UTILIZATION)


def confirmed() -> Column:
    return F.col("investigation_status") == F.lit(CONFIRMED)


def false_positive() -> Column:
    return F.col("investigation_status") == F.lit(FALSE_POSITIVE)


def revenue(deposits: str = "actual_deposits") -> Column:
    return F.col(deposits) * F.lit(REVENUE_RATE)


def dpd_bucket(dpd: str = "days_past_due") -> Column:
    d = F.col(dpd)
    return (
        F.when(d == 0, "Current")
        .when((d >= 1) & (d <= 29), "1-29 DPD")
        .when((d >= 30) & (d <= 59), "30-59 DPD")
        .when((d >= 60) & (d <= 89), "60-89 DPD")
        .when(d >= 90, "90+ DPD")
        .otherwise("Unknown")
    )


def count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def sum_if(cond: Column, value: Column | str) -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return F.sum(F.when(cond, v))
