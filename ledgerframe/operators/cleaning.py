"""Cleaning: deduplication, imputation and repair.

Order is fixed: dedup, then impute, then repair. Every step is a DataFrame -> DataFrame
function; `clean_tables` chains them for the four tables the mart cleans. Change markers
(`_chg_*` columns) are kept on request so a single aggregation can count what each step did.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.functions import rules
from ledgerframe.functions.quantiles import discrete_median
from ledgerframe.sources.mart import Mart

KEYS = {
    "customers": "customer_id",
    "bank_transactions": "transaction_id",
    "loans": "loan_id",
    "credit_cards": "card_id",
}


def first_version_order(df: DataFrame, key: list[str], first_by: str = "created_at") -> list[Column]:
    """Earliest `first_by`, then the remaining columns in table order, nulls first."""
    rest = [c for c in df.columns if c not in key and c != first_by and not c.startswith("_")]
    return [F.col(first_by).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in rest]


def dedup_keep_first(df: DataFrame, key: str | list[str], first_by: str = "created_at") -> DataFrame:
    """One row per key: the first delivered version.

    Rows are hash-partitioned on the key and sorted within each partition; the first row of
    each key is the one with no predecessor (`lag` is null). Almost every key is unique, so a
    map-side per-key limit (what a `row_number() == 1` filter would plan) would sort every input
    partition twice to drop a fraction of a percent of rows; this form sorts once, after the
    shuffle, in parallel across reducers. The survivor depends only on row content, never on
    file order or partitioning.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*first_version_order(df, keys, first_by))
    return df.withColumn("_prev", F.lag(F.lit(1)).over(w)).where(F.col("_prev").isNull()).drop("_prev")


def credit_score_medians(customers: DataFrame) -> DataFrame:
    """Floor of the exact median credit score per segment (out-of-range scores included)."""
    med = discrete_median(customers, "credit_score", ["customer_segment"])
    return med.select(
        "customer_segment",
        F.floor(F.col("median")).cast("smallint").alias("_fill_credit_score"),
    )


def income_means(customers: DataFrame) -> DataFrame:
    return customers.groupBy("customer_segment").agg(
        F.round(F.sum("annual_income") / F.count("annual_income"), 2).cast("decimal(14,2)").alias("_fill_annual_income")
    )


def rate_means(loans: DataFrame) -> DataFrame:
    return loans.groupBy("loan_type").agg(
        F.round(F.sum("interest_rate") / F.count("interest_rate"), 4).cast("decimal(6,4)").alias("_fill_interest_rate")
    )


def _fill_from(df: DataFrame, stats: DataFrame, by: str, col: str, marker: str) -> DataFrame:
    """Fill nulls of `col` from a per-group statistic; `marker` records rows actually filled.

    The groups are the few values of a label column, so their statistics travel as one map and
    no row of `df` has to move to meet them.
    """
    fill = f"_fill_{col}"
    entries = F.collect_list(F.struct(by, fill))
    known = stats.where(F.col(by).isNotNull() & F.col(fill).isNotNull()).agg(F.map_from_entries(entries)).scalar()
    value = F.element_at(known, F.col(by))
    return df.withColumn(marker, F.col(col).isNull() & value.isNotNull()).withColumn(col, F.coalesce(F.col(col), value))


def impute_credit_score(customers: DataFrame) -> DataFrame:
    return _fill_from(customers, credit_score_medians(customers), "customer_segment",
                      "credit_score", "_chg_credit_score")


def impute_annual_income(customers: DataFrame) -> DataFrame:
    return _fill_from(customers, income_means(customers), "customer_segment",
                      "annual_income", "_chg_annual_income")


def impute_interest_rate(loans: DataFrame) -> DataFrame:
    return _fill_from(loans, rate_means(loans), "loan_type", "interest_rate", "_chg_interest_rate")


def fill_unknown(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Replace nulls of each column with its label; marks filled rows in `_chg_<col>`."""
    out = df
    for col, label in mapping.items():
        out = out.withColumn(f"_chg_{col}", F.col(col).isNull()).withColumn(
            col, F.coalesce(F.col(col), F.lit(label))
        )
    return out


def flag_large_amounts(txns: DataFrame, limit: Decimal = rules.LARGE_AMOUNT_LIMIT) -> DataFrame:
    return txns.withColumn("is_outlier_amount", F.col("amount") > F.lit(limit))


def clamp_age(customers: DataFrame, lo: int = rules.AGE_MIN, hi: int = rules.AGE_MAX) -> DataFrame:
    age = F.col("age")
    new = F.when(age < lo, F.lit(lo)).when(age > hi, F.lit(hi)).otherwise(age).cast("smallint")
    return customers.withColumn("_chg_age", F.coalesce((age < lo) | (age > hi), F.lit(False))).withColumn(
        "age", new
    )


def fix_negative_balances(loans: DataFrame) -> DataFrame:
    bal = F.col("outstanding_balance")
    return loans.withColumn("_chg_outstanding_balance", bal < 0).withColumn(
        "outstanding_balance", F.when(bal < 0, F.abs(bal)).otherwise(bal).cast("decimal(18,2)")
    )


def _stamp(df: DataFrame, now) -> DataFrame:
    markers = [F.coalesce(F.col(c), F.lit(False)) for c in df.columns if c.startswith("_chg_")]
    changed = markers[0]
    for m in markers[1:]:
        changed = changed | m
    prior = F.col("updated_at") if "updated_at" in df.columns else F.lit(None).cast("timestamp_ntz")
    stamp = F.lit(now).cast("timestamp_ntz") if now is not None else F.lit(None).cast("timestamp_ntz")
    return df.withColumn("updated_at", F.when(changed, stamp).otherwise(prior))


def _drop_markers(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_chg_")])


def clean_customers(customers: DataFrame, now=None, markers: bool = False,
                    dedup: bool = True) -> DataFrame:
    df = dedup_keep_first(customers, "customer_id") if dedup else customers
    df = impute_credit_score(df)
    df = impute_annual_income(df)
    df = fill_unknown(df, {"occupation": "Unknown"})
    df = clamp_age(df)
    if now is not None or "updated_at" in customers.columns:
        df = _stamp(df, now)
    return df if markers else _drop_markers(df)


def clean_loans(loans: DataFrame, now=None, markers: bool = False, dedup: bool = True) -> DataFrame:
    df = dedup_keep_first(loans, "loan_id") if dedup else loans
    df = impute_interest_rate(df)
    df = fix_negative_balances(df)
    if now is not None or "updated_at" in loans.columns:
        df = _stamp(df, now)
    return df if markers else _drop_markers(df)


def clean_transactions(txns: DataFrame, markers: bool = False, dedup: bool = True) -> DataFrame:
    df = dedup_keep_first(txns, "transaction_id") if dedup else txns
    df = fill_unknown(df, {"channel": "Unknown Channel"})
    df = flag_large_amounts(df)
    return df if markers else _drop_markers(df)


def clean_cards(cards: DataFrame, dedup: bool = True) -> DataFrame:
    return dedup_keep_first(cards, "card_id") if dedup else cards


def clean_tables(mart: Mart, now=None) -> Mart:
    """The cleaned mart: the four keyed fact and customer tables deduplicated, imputed and
    repaired; branches, branch reports and flags pass through unchanged."""
    out = {}
    if mart.customers is not None:
        out["customers"] = clean_customers(mart.customers, now)
    if mart.loans is not None:
        out["loans"] = clean_loans(mart.loans, now)
    if mart.bank_transactions is not None:
        out["bank_transactions"] = clean_transactions(mart.bank_transactions)
    if mart.credit_cards is not None:
        out["credit_cards"] = clean_cards(mart.credit_cards)
    return mart.with_tables(**out)


def dedup_tables(mart: Mart) -> Mart:
    """One row per id in the four keyed tables, nothing imputed (the measure layer's view)."""
    out = {}
    for name, key in KEYS.items():
        df = getattr(mart, name)
        if df is not None:
            out[name] = dedup_keep_first(df, key)
    return mart.with_tables(**out)


# Steps whose changed rows are counted, per table, in the order they run.
CLEAN_STEPS = [
    ("customers", "dedup", None),
    ("bank_transactions", "dedup", None),
    ("loans", "dedup", None),
    ("credit_cards", "dedup", None),
    ("customers", "impute_credit_score", "_chg_credit_score"),
    ("customers", "impute_annual_income", "_chg_annual_income"),
    ("customers", "fill_occupation", "_chg_occupation"),
    ("customers", "clamp_age", "_chg_age"),
    ("loans", "impute_interest_rate", "_chg_interest_rate"),
    ("loans", "fix_negative_balance", "_chg_outstanding_balance"),
    ("bank_transactions", "fill_channel", "_chg_channel"),
    ("bank_transactions", "flag_outlier_amount", "is_outlier_amount"),
]
