"""Declared schemas of the seven mart tables.

Each table is described once: its columns in storage order with Spark type, whether the column
may be null, the declared string length, and the default the mart applies when a required value
is missing. Keys and foreign-key links live here too, so loaders, validators and cleaners share
one definition.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import types as T


@dataclass(frozen=True)
class Col:
    name: str
    dtype: T.DataType
    nullable: bool = False
    length: int | None = None
    default: object = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Col, ...]
    key: tuple[str, ...]
    checks: tuple[str, ...] = field(default_factory=tuple)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def col(self, name: str) -> Col:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


S = T.StringType()
D = T.DateType()
TS = T.TimestampNTZType()
B = T.BooleanType()
SH = T.ShortType()
I = T.IntegerType()


def dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


CUSTOMERS = TableSpec(
    "customers",
    (
        Col("customer_id", S, length=15),
        Col("first_name", S, True, 50),
        Col("last_name", S, True, 50),
        Col("age", SH, True),
        Col("state", S, length=2),
        Col("region", S, length=20),
        Col("occupation", S, True, 50),
        Col("annual_income", dec(14, 2), True),
        Col("credit_score", SH, True),
        Col("customer_segment", S, length=25),
        Col("risk_tier", SH),
        Col("account_open_date", D),
        Col("is_digital_customer", B, default=False),
        Col("num_products", SH, default=1),
        Col("is_active", B, default=True),
        Col("created_at", TS),
    ),
    key=("customer_id",),
)

BRANCHES = TableSpec(
    "branches",
    (
        Col("branch_id", S, length=12),
        Col("branch_name", S, length=100),
        Col("city", S, length=50),
        Col("state", S, length=2),
        Col("region", S, length=20),
        Col("branch_type", S, length=20),
        Col("num_employees", SH),
        Col("open_year", SH),
        Col("monthly_deposit_target", dec(18, 2)),
        Col("is_active", B, default=True),
        Col("created_at", TS),
    ),
    key=("branch_id",),
)

TRANSACTIONS = TableSpec(
    "bank_transactions",
    (
        Col("transaction_id", S, length=18),
        Col("customer_id", S, length=15),
        Col("branch_id", S, True, 12),
        Col("transaction_date", D),
        Col("transaction_type", S, length=25),
        Col("channel", S, True, 20),
        Col("amount", dec(18, 2)),
        Col("status", S, length=15, default="Completed"),
        Col("is_fraud_flag", B, default=False),
        Col("currency", S, length=3, default="USD"),
        Col("created_at", TS),
    ),
    key=("transaction_id",),
)

LOANS = TableSpec(
    "loans",
    (
        Col("loan_id", S, length=15),
        Col("customer_id", S, length=15),
        Col("loan_type", S, length=25),
        Col("origination_date", D),
        Col("loan_amount", dec(18, 2)),
        Col("outstanding_balance", dec(18, 2)),
        Col("interest_rate", dec(6, 4), True),
        Col("term_months", SH, True),
        Col("loan_status", S, length=20, default="Current"),
        Col("days_past_due", SH, default=0),
        Col("is_npl", B, default=False),
        Col("branch_originated", S, True, 12),
        Col("created_at", TS),
    ),
    key=("loan_id",),
)

CARDS = TableSpec(
    "credit_cards",
    (
        Col("card_id", S, length=15),
        Col("customer_id", S, length=15),
        Col("card_type", S, length=15),
        Col("credit_limit", dec(12, 2)),
        Col("current_balance", dec(12, 2), default=Decimal("0.00")),
        Col("utilization_rate", dec(5, 4), True),
        Col("open_date", D),
        Col("payment_status", S, length=15, default="Current"),
        Col("reward_points", I, default=0),
        Col("is_active", B, default=True),
        Col("annual_fee", dec(8, 2), default=Decimal("0.00")),
        Col("created_at", TS),
    ),
    key=("card_id",),
)

BRANCH_PERFORMANCE = TableSpec(
    "branch_performance",
    (
        Col("branch_id", S, length=12),
        Col("report_month", S, length=7),
        Col("actual_deposits", dec(18, 2)),
        Col("deposit_target", dec(18, 2)),
        Col("deposit_attainment", dec(6, 4)),
        Col("new_accounts_opened", SH, default=0),
        Col("loan_originations", SH, default=0),
        Col("operating_expenses", dec(18, 2)),
        Col("num_employees", SH),
        Col("revenue_per_employee", dec(14, 2), True),
        Col("csat_score", dec(3, 1), True),
        Col("sla_adherence_rate", dec(5, 4), True),
        Col("state", S, length=2),
        Col("region", S, length=20),
    ),
    key=("branch_id", "report_month"),
)

FRAUD_FLAGS = TableSpec(
    "risk_fraud_flags",
    (
        Col("flag_id", S, length=15),
        Col("transaction_id", S, length=18),
        Col("customer_id", S, length=15),
        Col("flag_date", D),
        Col("flag_category", S, length=35),
        Col("flagged_amount", dec(18, 2)),
        Col("investigation_status", S, length=20, default="Pending"),
        Col("loss_amount", dec(18, 2), default=Decimal("0.00")),
        Col("detection_method", S, length=20),
        Col("created_at", TS),
    ),
    key=("flag_id",),
)

TABLES: dict[str, TableSpec] = {
    t.name: t
    for t in (CUSTOMERS, BRANCHES, TRANSACTIONS, LOANS, CARDS, BRANCH_PERFORMANCE, FRAUD_FLAGS)
}

TABLE_ORDER = list(TABLES)


@dataclass(frozen=True)
class ForeignKey:
    table: str
    column: str
    parent: str
    parent_column: str

    @property
    def rule(self) -> str:
        return f"fk_{self.column}"


FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("bank_transactions", "customer_id", "customers", "customer_id"),
    ForeignKey("bank_transactions", "branch_id", "branches", "branch_id"),
    ForeignKey("loans", "customer_id", "customers", "customer_id"),
    ForeignKey("loans", "branch_originated", "branches", "branch_id"),
    ForeignKey("credit_cards", "customer_id", "customers", "customer_id"),
    ForeignKey("branch_performance", "branch_id", "branches", "branch_id"),
    ForeignKey("risk_fraud_flags", "transaction_id", "bank_transactions", "transaction_id"),
    ForeignKey("risk_fraud_flags", "customer_id", "customers", "customer_id"),
)
