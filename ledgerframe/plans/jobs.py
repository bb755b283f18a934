"""Runnable jobs: one function per report, taking a session and the folder holding the mart.

Each job reads only the tables it needs from `<source_dir>/<table>.parquet`, cleans them the
way the report requires (the cleaned mart, or one row per id with nothing imputed for the
measure layer, or the raw stored rows for validation), and returns a lazy DataFrame.
Report parameters default to the mart's reporting period, which ends on 2026-03-31.
"""

from __future__ import annotations

import logging
import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.operators import (analytics, cleaning, credit_risk, derive, drift, forecast, history, kpis, masking, measures, monitoring,
                                   persons, quality, reports, segmentation, stats, summaries, wire_fraud)
from ledgerframe.plans import incremental, refresh
from ledgerframe.sources.mart import Mart, read_mart, write_report
from ledgerframe.sources.parts import PartStore
from ledgerframe.sources.store import VersionedStore, materialize, run_folder

# Last day of the mart's reporting period; the default as-of date of every look-back.
PERIOD_END = "2026-03-31"
# Month in which the mart's transaction history begins.
HISTORY_START = "2023-01"

log = logging.getLogger("ledgerframe.jobs")


def months_back(as_of: str, months: int) -> str:
    """The month (yyyy-MM) that lies so many months before that of a date."""
    year, month = divmod(int(as_of[:4]) * 12 + int(as_of[5:7]) - 1 - months, 12)
    return f"{year:04d}-{month + 1:02d}"


def _csv_report(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    """Write a report as one headed CSV file (under a fresh run folder unless given) and
    return the report, which is computed once for both."""
    df = materialize(df)
    path = f"{out_dir or run_folder(spark, 'reports') + '/' + uuid.uuid4().hex}/{name}"
    write_report(df, path)
    log.info("wrote %s to %s", name, path)
    return df


class MartSource:
    """Where a job gets its three views of the mart: raw stored rows, the cleaned mart, and
    one row per id with nothing imputed. The default reads a folder and cleans on the fly;
    the daily refresh substitutes the versions it has just stored."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self.known: DataFrame | None = None

    def raw(self, *tables: str) -> Mart:
        return read_mart(self.spark, self.source_dir, tables)

    def cleaned(self, *tables: str) -> Mart:
        return cleaning.clean_tables(self.raw(*tables))

    def deduped(self, *tables: str) -> Mart:
        return cleaning.dedup_tables(self.raw(*tables))

    def customers(self) -> DataFrame:
        """The cleaned customers without names and load times, cleaned once for reports that read them several times."""
        if self.known is None:
            self.known = materialize(self.cleaned("customers").customers.drop("first_name", "last_name", "created_at"))
        return self.known

    def segments(self) -> DataFrame:
        """The cluster of every complete customer."""
        return segmentation.segment_customers(self.customers())


def _source(spark: SparkSession, source) -> MartSource:
    return source if isinstance(source, MartSource) else MartSource(spark, source)


def raw(spark: SparkSession, source, *tables: str) -> Mart:
    return _source(spark, source).raw(*tables)


def cleaned(spark: SparkSession, source, *tables: str) -> Mart:
    return _source(spark, source).cleaned(*tables)


def deduped(spark: SparkSession, source, *tables: str) -> Mart:
    return _source(spark, source).deduped(*tables)


# ---- KPI reports -------------------------------------------------------------------------

def loan_to_deposit_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    m = cleaned(spark, source_dir, "loans", "bank_transactions")
    return kpis.loan_to_deposit_monthly(m.loans, m.bank_transactions)


def revenue_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.revenue_by_product(cleaned(spark, source_dir, "loans").loans)


def cost_to_income_by_region(spark: SparkSession, source_dir: str, as_of: str = PERIOD_END,
                             months: int = 12) -> DataFrame:
    return kpis.cost_to_income_by_region(raw(spark, source_dir, "branch_performance").branch_performance,
                                         as_of, months)


def delinquency_by_product_region(spark: SparkSession, source_dir: str) -> DataFrame:
    m = cleaned(spark, source_dir, "loans", "customers")
    return kpis.delinquency_by_product_region(m.loans, m.customers)


def npl_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.npl_by_product(cleaned(spark, source_dir, "loans").loans)


def fraud_trend(spark: SparkSession, source_dir: str, as_of: str = PERIOD_END,
                months: int = 12) -> DataFrame:
    return kpis.fraud_trend(raw(spark, source_dir, "risk_fraud_flags").risk_fraud_flags, as_of, months)


def risk_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.risk_concentration(cleaned(spark, source_dir, "customers").customers)


def branch_attainment_ranking(spark: SparkSession, source_dir: str, as_of: str = PERIOD_END,
                              months: int = 6) -> DataFrame:
    m = raw(spark, source_dir, "branch_performance", "branches")
    return kpis.branch_attainment_ranking(m.branch_performance, m.branches, as_of, months)


def digital_channel_split(spark: SparkSession, source_dir: str, as_of: str = PERIOD_END,
                          months: int = 12) -> DataFrame:
    return kpis.digital_channel_split(cleaned(spark, source_dir, "bank_transactions").bank_transactions,
                                      as_of, months)


def segment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    m = cleaned(spark, source_dir, "customers", "loans", "credit_cards")
    return kpis.segment_summary(m.customers, m.loans, m.credit_cards)


def high_utilization_alerts(spark: SparkSession, source_dir: str, as_of: str = PERIOD_END) -> DataFrame:
    m = cleaned(spark, source_dir, "credit_cards", "customers")
    return kpis.high_utilization_alerts(m.credit_cards, m.customers, as_of)


def rolling_volume_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    m = cleaned(spark, source_dir, "bank_transactions", "customers")
    return kpis.rolling_volume_by_region(m.bank_transactions, m.customers)


def fraud_loss_ytd(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.fraud_loss_ytd(raw(spark, source_dir, "risk_fraud_flags").risk_fraud_flags)


def branch_quartiles(spark: SparkSession, source_dir: str, as_of: str = PERIOD_END,
                     months: int = 6) -> DataFrame:
    return kpis.branch_quartiles(raw(spark, source_dir, "branch_performance").branch_performance,
                                 as_of, months)


def state_risk_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    m = cleaned(spark, source_dir, "customers", "loans", "bank_transactions", "risk_fraud_flags")
    return kpis.state_risk_heatmap(m.customers, m.loans, m.bank_transactions, m.risk_fraud_flags)


# ---- validation and cleaning --------------------------------------------------------------

ALL_TABLES = ("customers", "branches", "bank_transactions", "loans", "credit_cards",
              "branch_performance", "risk_fraud_flags")


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.table_row_counts(raw(spark, source_dir, *ALL_TABLES))


def check_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_constraints(raw(spark, source_dir, *ALL_TABLES))


def check_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_lengths(raw(spark, source_dir, *ALL_TABLES))


def check_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_keys(raw(spark, source_dir, *ALL_TABLES))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_foreign_keys(raw(spark, source_dir, *ALL_TABLES))


def find_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.find_duplicates(raw(spark, source_dir, "customers", "bank_transactions", "loans",
                                       "credit_cards"))


def dedup_keep_first(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per transaction id (first delivered version); the number of rows removed is written as a report."""
    t = raw(spark, source_dir, "bank_transactions").bank_transactions
    ids = t.groupBy("transaction_id").agg(F.count("*").alias("n"))
    _csv_report(spark, ids.agg(F.sum("n").alias("rows_read"), (F.sum("n") - F.count("*")).alias("rows_removed")),
                "transactions_removed", out_dir)
    return cleaning.dedup_keep_first(t, "transaction_id")


def impute_credit_score(spark: SparkSession, source_dir: str) -> DataFrame:
    c = cleaning.impute_credit_score(cleaning.dedup_keep_first(
        raw(spark, source_dir, "customers").customers, "customer_id"))
    return c.select("customer_id", "customer_segment", "credit_score",
                    F.col("_chg_credit_score").alias("imputed"))


def impute_annual_income(spark: SparkSession, source_dir: str) -> DataFrame:
    c = cleaning.impute_annual_income(cleaning.dedup_keep_first(
        raw(spark, source_dir, "customers").customers, "customer_id"))
    return c.select("customer_id", "customer_segment", "annual_income",
                    F.col("_chg_annual_income").alias("imputed"))


def impute_interest_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    lo = cleaning.impute_interest_rate(cleaning.dedup_keep_first(raw(spark, source_dir, "loans").loans, "loan_id"))
    return lo.select("loan_id", "loan_type", "interest_rate", F.col("_chg_interest_rate").alias("imputed"))


def fill_unknown(spark: SparkSession, source_dir: str) -> DataFrame:
    t = cleaning.fill_unknown(deduped(spark, source_dir, "bank_transactions").bank_transactions,
                              {"channel": "Unknown Channel"})
    return t.select("transaction_id", "channel")


def flag_large_amounts(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Transactions with a mark on large amounts; the number of marked ones is written as a report."""
    t = cleaning.flag_large_amounts(deduped(spark, source_dir, "bank_transactions").bank_transactions)
    out = t.select("transaction_id", "amount", "is_outlier_amount")
    _csv_report(spark, out.agg(F.count_if("is_outlier_amount").alias("rows_flagged")), "large_amounts_flagged", out_dir)
    return out


def clamp_age(spark: SparkSession, source_dir: str) -> DataFrame:
    c = deduped(spark, source_dir, "customers").customers
    fixed = cleaning.clamp_age(c.select("customer_id", F.col("age").alias("age_before"), F.col("age")))
    return fixed.where(F.col("_chg_age")).select("customer_id", "age_before", F.col("age").alias("age_after"))


def fix_negative_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    lo = deduped(spark, source_dir, "loans").loans
    fixed = cleaning.fix_negative_balances(
        lo.select("loan_id", F.col("outstanding_balance").alias("balance_before"), "outstanding_balance"))
    return fixed.where(F.col("_chg_outstanding_balance")).select(
        "loan_id", "balance_before", F.col("outstanding_balance").alias("balance_after"))


def over_limit_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.over_limit_cards(deduped(spark, source_dir, "credit_cards").credit_cards)


def loans_without_active_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    m = deduped(spark, source_dir, "loans", "customers")
    return quality.loans_without_active_customer(m.loans, m.customers)


def orphan_fraud_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    m = raw(spark, source_dir, "risk_fraud_flags", "bank_transactions")
    return quality.orphan_fraud_flags(m.risk_fraud_flags, m.bank_transactions)


def quality_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    m = cleaned(spark, source_dir, "customers", "bank_transactions", "loans")
    return quality.quality_scorecard(m.customers, m.bank_transactions, m.loans)


# ---- derived columns ----------------------------------------------------------------------

def transaction_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    return derive.transaction_periods(deduped(spark, source_dir, "bank_transactions").bank_transactions)


def loan_dpd_buckets(spark: SparkSession, source_dir: str) -> DataFrame:
    return derive.loan_dpd_buckets(deduped(spark, source_dir, "loans").loans)


def npl_flag_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    return derive.npl_flag_mismatch(deduped(spark, source_dir, "loans").loans)


def region_from_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return derive.region_from_state(deduped(spark, source_dir, "customers").customers,
                                    derive.state_region_map(spark))


def branch_ratios(spark: SparkSession, source_dir: str) -> DataFrame:
    return derive.branch_ratios(raw(spark, source_dir, "branch_performance").branch_performance)


def card_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    return derive.card_terms(deduped(spark, source_dir, "credit_cards").credit_cards)


def open_fraud_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    return derive.open_fraud_cases(deduped(spark, source_dir, "bank_transactions").bank_transactions)


# ---- analytics ----------------------------------------------------------------------------

def segment_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.segment_distribution(cleaned(spark, source_dir, "customers").customers)


def risk_tier_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.risk_tier_distribution(cleaned(spark, source_dir, "customers").customers)


def income_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.income_histogram(cleaned(spark, source_dir, "customers").customers)


def income_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.income_quantiles_approx(cleaned(spark, source_dir, "customers").customers)


def monthly_transaction_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.monthly_transaction_volume(cleaned(spark, source_dir, "bank_transactions").bank_transactions)


def monthly_active_customers_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.monthly_active_customers_approx(
        cleaned(spark, source_dir, "bank_transactions").bank_transactions)


def loan_portfolio_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.loan_portfolio_mix(cleaned(spark, source_dir, "loans").loans)


def fraud_monthly_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.fraud_monthly_by_category(raw(spark, source_dir, "risk_fraud_flags").risk_fraud_flags)


def fraud_loss_by_category(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    df = analytics.fraud_loss_by_category(raw(spark, source_dir, "risk_fraud_flags").risk_fraud_flags)
    return _csv_report(spark, df, "fraud_loss_by_category", out_dir)


def detection_method_effectiveness(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.detection_method_effectiveness(raw(spark, source_dir, "risk_fraud_flags").risk_fraud_flags)


def monthly_fraud_loss(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.monthly_fraud_loss(raw(spark, source_dir, "risk_fraud_flags").risk_fraud_flags)


def fraud_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.fraud_totals(raw(spark, source_dir, "risk_fraud_flags").risk_fraud_flags)


def delinquency_by_product_tier(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    m = cleaned(spark, source_dir, "loans", "customers")
    df = analytics.delinquency_by_product_tier(m.loans, m.customers)
    return _csv_report(spark, df, "credit_risk_delinquency_summary", out_dir)


def delinquency_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    m = cleaned(spark, source_dir, "loans", "customers")
    return analytics.delinquency_heatmap(analytics.delinquency_by_product_tier(m.loans, m.customers))


def npl_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    m = cleaned(spark, source_dir, "loans", "customers")
    return analytics.npl_by_region(m.loans, m.customers)


def portfolio_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.portfolio_totals(cleaned(spark, source_dir, "loans").loans)


# ---- parameterised reports ----------------------------------------------------------------

def branch_performance_summary(spark: SparkSession, source_dir: str, start_month: str = "2025-04",
                               end_month: str = "2026-03", region: str | None = None) -> DataFrame:
    m = raw(spark, source_dir, "branch_performance", "branches")
    return reports.branch_performance_summary(m.branch_performance, m.branches, start_month, end_month, region)


def loan_risk_report(spark: SparkSession, source_dir: str, as_of: str = PERIOD_END,
                     loan_type: str | None = None) -> DataFrame:
    m = cleaned(spark, source_dir, "loans", "customers")
    return reports.loan_risk_report(m.loans, m.customers, as_of, loan_type)


def fraud_summary(spark: SparkSession, source_dir: str, start: str = "2025-01-01", end: str = "2025-12-31",
                  method: str | None = None) -> DataFrame:
    return reports.fraud_summary(raw(spark, source_dir, "risk_fraud_flags").risk_fraud_flags, start, end, method)


def customer_basics(spark: SparkSession, source_dir: str, as_of: str = PERIOD_END) -> DataFrame:
    return reports.customer_basics(cleaned(spark, source_dir, "customers").customers, as_of)


def customer_loans(spark: SparkSession, source_dir: str) -> DataFrame:
    m = cleaned(spark, source_dir, "loans", "customers")
    return reports.customer_loans(m.loans, m.customers)


def customer_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    m = cleaned(spark, source_dir, "credit_cards", "customers")
    return reports.customer_cards(m.credit_cards, m.customers)


def customer_recent_transactions(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    m = cleaned(spark, source_dir, "bank_transactions", "customers")
    return reports.customer_recent_transactions(m.bank_transactions, m.customers, None, n)


def customer_fraud_history(spark: SparkSession, source_dir: str) -> DataFrame:
    m = cleaned(spark, source_dir, "risk_fraud_flags", "customers")
    return reports.customer_fraud_history(m.risk_fraud_flags, m.customers)


def customer_risk_profile(spark: SparkSession, source_dir: str, as_of: str = PERIOD_END,
                          customer_ids: list[str] | None = None) -> DataFrame:
    """Basics, loans, active cards, recent transactions and fraud history of the given customers, or of all."""
    m = cleaned(spark, source_dir, "customers", "loans", "credit_cards", "bank_transactions", "risk_fraud_flags")
    ids = spark.createDataFrame([(i,) for i in customer_ids], "customer_id string") if customer_ids is not None else None
    return reports.risk_profile_parts(reports.customer_risk_profile(
        m.customers, m.loans, m.credit_cards, m.bank_transactions, m.risk_fraud_flags, as_of, ids))


def customer_360(spark: SparkSession, source_dir: str) -> DataFrame:
    m = cleaned(spark, source_dir, "customers", "loans", "credit_cards", "bank_transactions", "risk_fraud_flags")
    return reports.customer_360(m.customers, m.loans, m.credit_cards, m.bank_transactions, m.risk_fraud_flags)


# ---- watch lists and service measures ------------------------------------------------------

def new_account_velocity(spark: SparkSession, source_dir: str, as_of: str = PERIOD_END) -> DataFrame:
    m = cleaned(spark, source_dir, "customers", "bank_transactions", "risk_fraud_flags")
    return monitoring.new_account_velocity(m.customers, m.bank_transactions, m.risk_fraud_flags, as_of)


def early_warning_outreach(spark: SparkSession, source_dir: str, as_of: str = PERIOD_END) -> DataFrame:
    m = cleaned(spark, source_dir, "customers", "loans", "credit_cards")
    return monitoring.early_warning_outreach(m.customers, m.loans, m.credit_cards, as_of)


def fraud_detection_time(spark: SparkSession, source_dir: str) -> DataFrame:
    m = raw(spark, source_dir, "risk_fraud_flags", "bank_transactions")
    return monitoring.fraud_detection_time(m.risk_fraud_flags, m.bank_transactions)


def branch_efficiency(spark: SparkSession, source_dir: str) -> DataFrame:
    m = raw(spark, source_dir, "branches", "branch_performance")
    return monitoring.branch_efficiency(m.branches, m.branch_performance)


# ---- forecasting, correlation, segmentation ------------------------------------------------

def deposit_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast.deposit_trend(cleaned(spark, source_dir, "bank_transactions").bank_transactions)


def deposit_forecast(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    df = forecast.deposit_forecast(cleaned(spark, source_dir, "bank_transactions").bank_transactions)
    return _csv_report(spark, df, "deposit_forecast_6month", out_dir)


def deposit_forecast_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    m = cleaned(spark, source_dir, "bank_transactions", "customers")
    return forecast.deposit_forecast_by_region(m.bank_transactions, m.customers)


def seasonal_deposit_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    m = cleaned(spark, source_dir, "bank_transactions", "customers")
    return forecast.seasonal_deposit_forecast(m.bank_transactions, m.customers)


def correlation_matrix(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    df = stats.correlation_matrix(cleaned(spark, source_dir, "customers").customers)
    return _csv_report(spark, df, "correlation_matrix", out_dir)


def key_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.key_correlations(stats.correlation_matrix(cleaned(spark, source_dir, "customers").customers))


def standardize_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return segmentation.standardize(cleaned(spark, source_dir, "customers").customers)


def segment_customers(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    return _csv_report(spark, _source(spark, source_dir).segments(), "customer_segments", out_dir)


def cluster_profiles(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    source = _source(spark, source_dir)
    df = segmentation.cluster_profiles(source.segments(), source.customers())
    return _csv_report(spark, df, "customer_cluster_profiles", out_dir)


def cluster_silhouette(spark: SparkSession, source_dir: str) -> DataFrame:
    source = _source(spark, source_dir)
    points, assigned = segmentation.points(source.customers()), source.segments()
    return segmentation.silhouette(points.join(assigned.select("customer_id", "cluster"), "customer_id", "inner"))


def cluster_separation(spark: SparkSession, source_dir: str) -> DataFrame:
    source = _source(spark, source_dir)
    return segmentation.cluster_separation(source.segments(), source.customers())


def kmeans_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    return segmentation.kmeans_sweep(segmentation.points(cleaned(spark, source_dir, "customers").customers))


# ---- measures -----------------------------------------------------------------------------

def kpi_financial(spark: SparkSession, source_dir: str) -> DataFrame:
    m = deduped(spark, source_dir, "bank_transactions", "loans", "branch_performance", "branches")
    return measures.kpi_financial(m.bank_transactions, m.loans, m.branch_performance, m.branches)


def kpi_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    m = deduped(spark, source_dir, "loans", "risk_fraud_flags", "bank_transactions", "customers")
    return measures.kpi_risk(m.loans, m.risk_fraud_flags, m.bank_transactions, m.customers)


def kpi_operations(spark: SparkSession, source_dir: str) -> DataFrame:
    m = deduped(spark, source_dir, "branch_performance", "bank_transactions")
    return measures.kpi_operations(m.branch_performance, m.bank_transactions)


def kpi_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    m = deduped(spark, source_dir, "customers", "credit_cards")
    return measures.kpi_customer(m.customers, m.credit_cards)


def kpi_time_intelligence(spark: SparkSession, source_dir: str, start_month: str = HISTORY_START,
                          end_month: str = "2026-03") -> DataFrame:
    m = deduped(spark, source_dir, "bank_transactions", "risk_fraud_flags")
    return measures.kpi_time_intelligence(spark, m.bank_transactions, m.risk_fraud_flags, start_month, end_month)


def kpi_scorecard(spark: SparkSession, source_dir: str, end_month: str = PERIOD_END[:7]) -> DataFrame:
    months = kpi_time_intelligence(spark, source_dir, end_month=end_month)
    return measures.kpi_scorecard(kpi_risk(spark, source_dir), kpi_financial(spark, source_dir),
                                  kpi_operations(spark, source_dir), months, end_month)


def kpi_by_customer_region(spark: SparkSession, source_dir: str) -> DataFrame:
    m = deduped(spark, source_dir, "customers", "bank_transactions", "loans", "risk_fraud_flags")
    return measures.kpi_by_customer_region(m.customers, m.bank_transactions, m.loans, m.risk_fraud_flags)


def monthly_measures(spark: SparkSession, source_dir: str, start_month: str = HISTORY_START,
                     end_month: str = "2026-03") -> DataFrame:
    m = deduped(spark, source_dir, "bank_transactions", "risk_fraud_flags")
    return measures.monthly_measures(spark, m.bank_transactions, m.risk_fraud_flags, start_month, end_month)


# Measures a customer-region slice can reach (branch reports are not linked to customers).
CUSTOMER_REACHABLE = [
    "total_deposits", "total_withdrawals", "net_cash_flow", "total_loan_balance", "loan_to_deposit_ratio",
    "estimated_nim", "npl_balance", "npl_ratio", "delinquency_rate", "fraud_flags", "confirmed_cases",
    "fraud_loss", "fraud_precision", "false_positive_rate", "fraud_txn_rate", "active_customers",
    "high_risk_customers", "high_risk_pct", "digital_adoption_rate", "avg_credit_score", "avg_products",
    "active_cards", "high_util_cards", "high_util_rate", "avg_credit_limit", "avg_cc_balance",
]


def kpi_slice(spark: SparkSession, source_dir: str, measure_names=None, by=("customers.region",
              "customers.customer_segment"), filters=None) -> DataFrame:
    m = deduped(spark, source_dir, *ALL_TABLES)
    f = filters if filters is not None else {"date_from": "2025-01-01", "date_to": "2025-12-31"}
    return measures.evaluate(m, list(measure_names or CUSTOMER_REACHABLE), list(by), f)


# ---- stored summaries and versions -----------------------------------------------------------

def _stored(spark: SparkSession, name: str, store_root: str | None, **tables: DataFrame) -> list[DataFrame]:
    """Store tables as a new version under a root, and read them back."""
    store = VersionedStore(spark, store_root or run_folder(spark, name))
    version = refresh.write_tables(store, tables)
    return [store.read(table, version) for table in tables]


def measure_rollups(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Store the monthly measures rolled up over period, region and segment; `summaries.rollup_slice` answers from them."""
    m = deduped(spark, source_dir, "bank_transactions", "customers", "risk_fraud_flags")
    return _stored(spark, "measure_rollups", store_root, rollups=summaries.measure_rollups(m.bank_transactions, m.risk_fraud_flags, m.customers))[0]


def customer_retention(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Store a summary of active customers per month and region, and compare every two months."""
    m = cleaned(spark, source_dir, "bank_transactions", "customers")
    return summaries.customer_retention(*_stored(
        spark, "active_customers", store_root, active_customers=summaries.active_customer_summaries(m.bank_transactions, m.customers)))


def income_quantiles_by_slice(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Store income summaries of the finest groups, and merge them for every combination of slicers."""
    c = cleaned(spark, source_dir, "customers").customers
    return summaries.income_quantiles_by_slice(*_stored(spark, "incomes", store_root, incomes=summaries.income_summaries(c)))


def loan_book_history(spark: SparkSession, source_dir: str, store_root: str | None = None, end_month: str = PERIOD_END[:7]) -> DataFrame:
    """Store all versions of loans and customers with their periods; the loan book at each month end."""
    m = raw(spark, source_dir, "loans", "customers")
    loans, customers = _stored(spark, "versions", store_root, loan_versions=history.versions(m.loans, "loan_id"),
                               customer_versions=history.versions(m.customers, "customer_id"))
    return history.loan_book_history(loans, customers, HISTORY_START, end_month)


def load_drift(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Store the distributions of every monthly load, and compare each load with the one before."""
    m = raw(spark, source_dir, "customers", "bank_transactions", "loans", "credit_cards", "risk_fraud_flags")
    return drift.load_drift(*_stored(spark, "load_distributions", store_root, load_distributions=drift.load_distributions(m)))


def same_person_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return persons.same_person_customers(deduped(spark, source_dir, "customers").customers)


# ---- end-to-end jobs ----------------------------------------------------------------------

def load_mart(spark: SparkSession, source_dir: str, store_root: str | None = None, loaded_at: str = PERIOD_END + " 00:00:00") -> DataFrame:
    """Load the raw tables into a new version of the stored mart; row counts per table."""
    root = store_root or run_folder(spark, "mart")
    return refresh.load_mart(spark, source_dir, root, loaded_at=loaded_at).counts


def incremental_refresh(spark: SparkSession, source_dir: str, store_root: str | None = None,
                        last_load: str = "2026-03-01 00:00:00", end_month: str = PERIOD_END[:7]) -> DataFrame:
    """Apply the rows that arrived since the last load to the stored mart; rows arrived, added, repeated and stored.

    A store without a mart first gets everything that arrived before.
    """
    store = PartStore(spark, store_root or f"{run_folder(spark, 'incremental_mart')}/{uuid.uuid4().hex}")
    rows = raw(spark, source_dir, *incremental.KEYED)
    late = F.coalesce(F.col("created_at") >= F.lit(last_load).cast("timestamp_ntz"), F.lit(False))
    if not store.parts():
        incremental.apply_arrivals(store, Mart(**{name: df.where(~late) for name, df in rows.items()}), HISTORY_START, end_month)
    return incremental.apply_arrivals(store, Mart(**{name: df.where(late) for name, df in rows.items()}), HISTORY_START, end_month)


def load_mart_csv(spark: SparkSession, source_dir: str, store_root: str | None = None,
                  loaded_at: str = PERIOD_END + " 00:00:00") -> DataFrame:
    """Load the mart from its CSV files; per column, how many fields were empty or did not fit."""
    return refresh.load_mart_csv(spark, source_dir, store_root or run_folder(spark, "mart_from_csv"), loaded_at).counts


def clean_mart(spark: SparkSession, source_dir: str, store_root: str | None = None,
               now: str = PERIOD_END + " 00:00:00") -> DataFrame:
    """Clean the four keyed tables into a new version of the cleaned mart; rows changed per step."""
    root = store_root or run_folder(spark, "cleaned_mart")
    m = raw(spark, source_dir, "customers", "bank_transactions", "loans", "credit_cards")
    return refresh.clean_mart(spark, m, root, now).changes


def mask_mart(spark: SparkSession, source_dir: str, store_root: str | None = None, secret: str | None = None) -> DataFrame:
    """Store a copy of the mart without identities; rows, customers and rows without a customer per table.

    The same secret gives the same pseudonyms again; without one a new secret is drawn and forgotten.
    """
    store = VersionedStore(spark, store_root or run_folder(spark, "masked_mart"))
    version = refresh.write_tables(store, dict(masking.mask_mart(
        raw(spark, source_dir, *ALL_TABLES), secret or secrets.token_hex(32)).items()))
    return masking.link_counts(refresh.read_stored(store, ALL_TABLES, version))


def credit_risk_scores(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Probability of being non-performing for every active loan; the fitted model is stored for new loans."""
    m = cleaned(spark, source_dir, "loans", "customers")
    scores, model = credit_risk.credit_risk_scores(m.loans, m.customers)
    model.coalesce(1).write.parquet(f"{out_dir or run_folder(spark, 'credit_risk') + '/' + uuid.uuid4().hex}/model")
    return scores


def wire_fraud_scores(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fraud probability of every wire transfer; the fitted model is stored for new wires."""
    m = cleaned(spark, source_dir, "bank_transactions", "customers")
    scores, model = wire_fraud.wire_fraud_scores(m.bank_transactions, m.customers)
    model.coalesce(1).write.parquet(f"{out_dir or run_folder(spark, 'wire_fraud') + '/' + uuid.uuid4().hex}/model")
    return scores


def validate_mart(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                  strict: bool = False) -> DataFrame:
    """Every structural check as one violations table, written with the offending rows."""
    out = out_dir or f"{run_folder(spark, 'validation')}/{uuid.uuid4().hex}"
    return refresh.validate_mart(spark, raw(spark, source_dir, *ALL_TABLES), out, strict).violations


def dashboard_data(spark: SparkSession, source, name: str, as_of: str = PERIOD_END) -> dict[str, DataFrame]:
    """The datasets behind the dashboard that a job of this name feeds."""
    from ledgerframe.plans import dashboards
    dedup = deduped(spark, source, *ALL_TABLES)
    if name == "executive_datasets":
        return dashboards.executive_datasets(dedup)
    if name == "risk_datasets":
        return dashboards.risk_datasets(dedup, as_of)
    if name == "branch_datasets":
        return dashboards.branch_datasets(dedup, months_back(as_of, 11), as_of[:7])
    source = _source(spark, source)
    return dashboards.customer_datasets(dedup, source.cleaned(*ALL_TABLES).with_tables(customers=source.customers()), source.segments())


def _dashboard(spark: SparkSession, source, name: str, as_of: str = PERIOD_END) -> DataFrame:
    from ledgerframe.plans import dashboards
    return dashboards.as_feed(dashboard_data(spark, source, name, as_of))


def executive_datasets(spark: SparkSession, source_dir: str) -> DataFrame:
    return _dashboard(spark, source_dir, "executive_datasets")


def risk_datasets(spark: SparkSession, source_dir: str, as_of: str = PERIOD_END) -> DataFrame:
    return _dashboard(spark, source_dir, "risk_datasets", as_of)


def branch_datasets(spark: SparkSession, source_dir: str, as_of: str = PERIOD_END) -> DataFrame:
    return _dashboard(spark, source_dir, "branch_datasets", as_of)


def customer_datasets(spark: SparkSession, source_dir: str) -> DataFrame:
    return _dashboard(spark, source_dir, "customer_datasets")


def analytics_reports(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    from ledgerframe.plans import daily
    out = out_dir or f"{run_folder(spark, 'analytics_reports')}/{uuid.uuid4().hex}"
    source = _source(spark, source_dir)
    return daily.analytics_reports(spark, source.cleaned(*ALL_TABLES).with_tables(customers=source.customers()), source.segments(), out)


def daily_refresh(spark: SparkSession, source_dir: str, root: str | None = None,
                  as_of: str = PERIOD_END) -> DataFrame:
    from ledgerframe.plans import daily
    return daily.daily_refresh(spark, source_dir, root or run_folder(spark, "refresh"), as_of)


# ---- streaming ----------------------------------------------------------------------------

def stream_transactions_ingest(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Stream the transactions into a store with one row per id; the stored rows."""
    from ledgerframe.streaming import ingest
    r = root or f"{run_folder(spark, 'txn_ingest')}/{uuid.uuid4().hex}"
    q, sink = ingest.ingest_transactions(spark, source_dir, r)
    q.awaitTermination()
    return sink.read()


def stream_fraud_monthly(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Stream the fraud flags into monthly aggregates; the latest committed snapshot."""
    from ledgerframe.streaming import ingest
    r = root or f"{run_folder(spark, 'fraud_monthly')}/{uuid.uuid4().hex}"
    q, sink = ingest.fraud_monthly_stream(spark, source_dir, r)
    q.awaitTermination()
    return sink.read()


def transaction_velocity_alerts(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Stream transactions into daily totals per customer; the days beyond the limits."""
    from ledgerframe.streaming import ingest
    r = root or f"{run_folder(spark, 'velocity')}/{uuid.uuid4().hex}"
    q, watch = ingest.velocity_alert_stream(spark, source_dir, r)
    q.awaitTermination()
    return watch.alerts()


def fraud_episodes(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Stream the transactions in and group the fraudulent ones of each customer into episodes."""
    from ledgerframe.streaming import episodes
    r = root or f"{run_folder(spark, 'fraud_episodes')}/{uuid.uuid4().hex}"
    q, watch = episodes.fraud_episode_stream(spark, source_dir, r)
    q.awaitTermination()
    return watch.episodes()
