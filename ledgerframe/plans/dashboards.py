"""The datasets behind the four dashboards (executive, risk, branch, customer).

Each builder returns named DataFrames; its filters apply to every one of them. `as_feed` turns any such bundle into one long table
`(dataset, grain, measure, value)` that a BI tool can load as a single feed: the grain columns
of each row are kept as a JSON object and every numeric measure becomes one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerframe.functions import rules
from ledgerframe.operators import analytics, kpis, measures, reports, segmentation
from ledgerframe.sources.mart import Mart

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def as_feed(datasets: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for name, df in datasets.items():
        nums = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC)]
        dims = [f.name for f in df.schema.fields if f.name not in nums]
        grain = F.to_json(F.struct(*[F.col(d).cast("string").alias(d) for d in dims])) if dims else F.lit("{}")
        if not nums:
            nums_cols = [F.struct(F.lit("rows").alias("measure"), F.lit(1.0).alias("value"))]
        else:
            nums_cols = [F.struct(F.lit(n).alias("measure"), F.col(n).cast("double").alias("value")) for n in nums]
        parts.append(df.select(F.lit(name).alias("dataset"), grain.alias("grain"),
                               F.explode(F.array(*nums_cols)).alias("_m"))
                     .select("dataset", "grain", "_m.measure", "_m.value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


HEADLINE = {
    "executive": ["total_deposits", "total_loan_balance", "npl_ratio", "loan_to_deposit_ratio",
                  "digital_adoption_rate"],
    "risk": ["npl_ratio", "delinquency_rate", "fraud_loss", "fraud_precision", "high_risk_pct"],
    "branch": ["branch_deposits", "deposit_attainment", "new_accounts", "avg_csat", "cost_to_income_ratio"],
    "customer": ["active_customers", "avg_credit_score", "avg_products", "high_util_rate",
                 "digital_adoption_rate"],
}


def executive_datasets(mart: Mart, filters: dict | None = None) -> dict[str, DataFrame]:
    mart = measures.slice_mart(mart, filters)
    perf = mart.branch_performance
    return {
        "headline": measures.evaluate(mart, HEADLINE["executive"]),
        "monthly_deposits_vs_target": perf.groupBy("report_month").agg(
            F.sum("actual_deposits").alias("actual_deposits"), F.sum("deposit_target").alias("deposit_target")),
        "loan_mix": analytics.loan_portfolio_mix(mart.loans),
        "attainment_by_region": measures.evaluate(
            mart, ["branch_deposits", "deposit_target", "deposit_attainment"], ["branches.region"]),
        "tier_distribution": analytics.risk_tier_distribution(mart.customers),
    }


def risk_datasets(mart: Mart, as_of, filters: dict | None = None) -> dict[str, DataFrame]:
    every = mart.bank_transactions  # a flag's own date counts, not that of its transaction
    mart = measures.slice_mart(mart, filters)
    recent = mart.risk_fraud_flags.where(
        (F.col("flag_date") > F.date_sub(F.lit(str(as_of)).cast("date"), 30))
        & (F.col("flag_date") <= F.lit(str(as_of)).cast("date")))
    head = measures.evaluate(mart, HEADLINE["risk"]).select(
        "*", recent.agg(F.count("*")).scalar().alias("flags_last_30_days"))
    by_tier = analytics.delinquency_by_product_tier(mart.loans, mart.customers)
    util = (
        mart.credit_cards.where(F.col("is_active") & rules.high_util())
        .join(mart.customers.select("customer_id", "customer_segment"), "customer_id", "inner")
        .groupBy("customer_segment").agg(F.count("*").alias("high_util_cards"))
    )
    prof = reports.customer_risk_profile(mart.customers, mart.loans, mart.credit_cards,
                                         mart.bank_transactions, mart.risk_fraud_flags, as_of)
    return {
        "headline": head,
        "delinquency_by_type": by_tier.groupBy("loan_type").agg(
            F.sum("total_loans").alias("total_loans"), F.sum("delinquent_30plus").alias("delinquent_30plus")),
        "loss_by_category": analytics.fraud_loss_by_category(mart.risk_fraud_flags),
        "monthly_fraud_by_category": analytics.fraud_monthly_by_category(mart.risk_fraud_flags),
        "npl_by_state": kpis.state_risk_heatmap(mart.customers, mart.loans, every,
                                                mart.risk_fraud_flags),
        "high_util_cards_by_segment": util,
        "customer_drill_through": reports.risk_profile_overview(prof),
    }


def branch_datasets(mart: Mart, start_month: str, end_month: str, filters: dict | None = None) -> dict[str, DataFrame]:
    mart = measures.slice_mart(mart, filters)
    perf = mart.branch_performance.where(F.col("report_month").between(start_month, end_month))
    summary = reports.branch_performance_summary(mart.branch_performance, mart.branches, start_month, end_month)
    ranked = summary.withColumn(
        "attainment_rank", F.rank().over(Window.orderBy(F.col("overall_attainment_pct").desc_nulls_last())))
    by_type = perf.join(mart.branches.select("branch_id", "branch_type"), "branch_id", "inner").groupBy(
        "branch_type").agg(F.sum("operating_expenses").alias("operating_expenses"),
                           F.sum(rules.revenue()).alias("estimated_revenue"))
    return {
        "headline": measures.evaluate(mart, HEADLINE["branch"]),
        "branch_ranking": ranked,
        "new_accounts_by_region": perf.groupBy("report_month", "region").agg(
            F.sum("new_accounts_opened").alias("new_accounts")),
        "opex_vs_revenue_by_type": by_type,
        "branch_monthly_trend": perf.select("branch_id", "report_month", "actual_deposits", "deposit_target",
                                            "deposit_attainment", "csat_score"),
    }


def customer_datasets(mart: Mart, cleaned: Mart, assigned: DataFrame, filters: dict | None = None,
                      sample_size: int = 2000, seed: int = 42) -> dict[str, DataFrame]:
    """`mart` is one row per id (for the measures); `assigned` holds the clusters of all customers.

    Filters choose which customers are shown.
    """
    mart, cleaned = measures.slice_mart(mart, filters), measures.slice_mart(cleaned, filters)
    sample = (
        cleaned.customers.where(F.col("annual_income").isNotNull() & F.col("credit_score").isNotNull())
        .select("customer_id", "customer_segment", "annual_income", "credit_score")
        .orderBy(F.xxhash64("customer_id", F.lit(seed)), "customer_id").limit(sample_size)
    )
    util_hist = mart.credit_cards.where(F.col("is_active") & F.col("utilization_rate").isNotNull()).groupBy(
        F.least(F.width_bucket(F.col("utilization_rate").cast("double"), F.lit(0.0), F.lit(1.0), F.lit(10)),
                F.lit(11)).alias("utilization_bucket")).agg(F.count("*").alias("cards"))
    return {
        "headline": measures.evaluate(mart, HEADLINE["customer"]),
        "segment_mix": analytics.segment_distribution(mart.customers),
        "income_score_sample": sample,
        "cluster_summary": segmentation.cluster_profiles(assigned, cleaned.customers),
        "utilization_histogram": util_hist,
        "segment_drill_through": kpis.segment_summary(cleaned.customers, cleaned.loans, cleaned.credit_cards),
    }

