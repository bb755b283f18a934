"""Exploratory, fraud and credit analytics: distributions, histograms, monthly volumes,
portfolio mix, fraud effectiveness and delinquency tables."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.functions import rules
from ledgerframe.functions.dates import month_label
from ledgerframe.functions.numeric import mean, pct
from ledgerframe.functions.quantiles import exact_percentile
from ledgerframe.functions.rules import count_if
from ledgerframe.functions.sql_views import clean_views
from ledgerframe.sources.store import materialize


def _zero():
    return F.lit(Decimal("0.00"))


def segment_distribution(customers: DataFrame) -> DataFrame:
    return customers.groupBy("customer_segment").agg(F.count("*").alias("customer_count"))


def risk_tier_distribution(customers: DataFrame) -> DataFrame:
    return customers.groupBy("risk_tier").agg(F.count("*").alias("customer_count"))


def income_histogram(customers: DataFrame, bins: int = 40, clip: str = "0.97") -> DataFrame:
    """Per segment, incomes capped at the segment's exact interpolated percentile `clip`,
    counted in `bins` equal bins from the minimum to the cap (the last bin closed), with
    every bin present; plus the overall exact median income on every row."""
    inc = materialize(
        customers.where(F.col("annual_income").isNotNull()).select("customer_segment", "annual_income"))
    q = exact_percentile(inc, "annual_income", ["customer_segment"], clip)
    stats = q.select(
        "customer_segment",
        F.col("v_min").alias("_min"),
        (F.col("pct_lo") + (F.col("pct_hi") - F.col("pct_lo")) * F.col("frac")).alias("_cap"),
    )
    span = F.col("_cap") - F.col("_min")
    capped = F.least(F.col("annual_income"), F.col("_cap"))
    bin_no = F.when(span <= 0, F.lit(1)).otherwise(
        F.least(F.floor((capped - F.col("_min")) * bins / span) + 1, F.lit(bins))
    ).cast("int")
    counts = inc.join(stats, "customer_segment", "inner").groupBy("customer_segment", bin_no.alias("bin")).agg(
        F.count("*").alias("customer_count")
    )
    grid = stats.select(
        "customer_segment", "_min", "_cap", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    )
    med = exact_percentile(inc, "annual_income", [], "0.5").select(
        (F.col("pct_lo") + (F.col("pct_hi") - F.col("pct_lo")) * F.col("frac")).cast("double")
        .alias("overall_median_income"),
    )
    width = (F.col("_cap") - F.col("_min")).cast("double") / bins
    out = grid.join(counts, ["customer_segment", "bin"], "left").select(
        "*", med.scalar().alias("overall_median_income"))
    return out.select(
        "customer_segment", "bin",
        (F.col("_min").cast("double") + (F.col("bin") - 1) * width).alias("bin_low"),
        (F.col("_min").cast("double") + F.col("bin") * width).alias("bin_high"),
        F.coalesce(F.col("customer_count"), F.lit(0)).cast("bigint").alias("customer_count"),
        "overall_median_income",
    )


def income_quantiles_approx(customers: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 97th percentile of income per segment in one pass
    (rank error at most n / accuracy), with the exact count."""
    q = customers.where(F.col("annual_income").isNotNull()).groupBy("customer_segment").agg(
        F.count("*").alias("n"),
        F.percentile_approx("annual_income", [0.25, 0.5, 0.75, 0.97], accuracy).alias("_q"),
    )
    return q.select(
        "customer_segment", "n",
        *[F.col("_q")[i].cast("decimal(14,2)").alias(name)
          for i, name in enumerate(["q25", "q50", "q75", "q97"])],
    )


def monthly_transaction_volume(txns: DataFrame) -> DataFrame:
    return txns.where(rules.completed()).groupBy(
        month_label("transaction_date").alias("report_month")
    ).agg(F.count("*").alias("txn_count"), F.sum("amount").alias("txn_volume"))


def monthly_active_customers_approx(txns: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct customers with a completed transaction per month, by HyperLogLog++ sketches
    (relative standard deviation `rsd`), with the exact transaction count."""
    return txns.where(rules.completed()).groupBy(month_label("transaction_date").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("active_customers"),
        F.count("*").alias("txn_count"),
    )


def loan_portfolio_mix(loans: DataFrame) -> DataFrame:
    agg = loans.where(rules.active_loan()).groupBy("loan_type").agg(
        F.count("*").alias("loan_count"), F.sum("outstanding_balance").alias("total_balance")
    )
    total = F.sum("total_balance").over(Window.partitionBy())
    return agg.withColumn("share_pct", pct(F.col("total_balance"), total))


def fraud_monthly_by_category(flags: DataFrame) -> DataFrame:
    agg = flags.groupBy(month_label("flag_date").alias("flag_month"), "flag_category").agg(
        F.count("*").alias("total_flags"),
        F.sum("flagged_amount").alias("total_flagged_amount"),
        F.sum("loss_amount").alias("total_loss"),
        count_if(rules.confirmed()).alias("confirmed_count"),
        count_if(rules.false_positive()).alias("false_positive_count"),
    )
    return agg.withColumn("precision_pct", pct("confirmed_count", "total_flags"))


def fraud_loss_by_category(flags: DataFrame) -> DataFrame:
    agg = flags.where(rules.confirmed()).groupBy("flag_category").agg(
        F.sum("loss_amount").alias("total_loss"), F.count("*").alias("case_count")
    )
    return agg.withColumn("avg_loss", F.col("total_loss").cast("double") / F.col("case_count"))


def detection_method_effectiveness(flags: DataFrame, fp_limit: int = 25, fp_target: int = 22) -> DataFrame:
    agg = flags.groupBy("detection_method").agg(
        F.count("*").alias("cases"),
        count_if(rules.confirmed()).alias("confirmed"),
        F.sum("loss_amount").alias("loss"),
        count_if(rules.false_positive()).alias("_fp"),
    )
    prec = pct("confirmed", "cases")
    c, n = F.col("confirmed"), F.col("cases")
    return agg.select(
        "detection_method", "cases", "confirmed", "loss",
        prec.alias("precision_pct"),
        (F.lit(100.0) - prec).alias("fp_complement_pct"),
        pct("_fp", "cases").alias("fp_status_pct"),
        # 100 - 100c/n >= limit, decided on integers.
        (F.lit(100) * (n - c) >= F.lit(fp_limit) * n).alias("high_fp"),
        (F.lit(100) * (n - c) <= F.lit(fp_target) * n).alias("meets_target"),
    )


def monthly_fraud_loss(flags: DataFrame) -> DataFrame:
    return flags.groupBy(month_label("flag_date").alias("flag_month")).agg(
        F.sum("loss_amount").alias("total_loss")
    )


def fraud_totals(flags: DataFrame) -> DataFrame:
    return flags.agg(
        count_if(rules.confirmed()).alias("confirmed_cases"),
        F.sum("loss_amount").cast("decimal(28,2)").alias("total_loss"),
    )


def delinquency_by_product_tier(loans: DataFrame, customers: DataFrame) -> DataFrame:
    act = loans.where(rules.active_loan()).select(
        "customer_id", "loan_type", "days_past_due", "is_npl", "outstanding_balance"
    )
    j = act.join(customers.select("customer_id", "risk_tier"), "customer_id", "inner")
    agg = j.groupBy("loan_type", "risk_tier").agg(
        F.count("*").alias("total_loans"),
        count_if(rules.delinquent()).alias("delinquent_30plus"),
        count_if(F.col("is_npl")).alias("npl_count"),
        F.sum("outstanding_balance").alias("total_outstanding"),
        F.sum(F.when(F.col("is_npl"), F.col("outstanding_balance")).otherwise(_zero())).alias("npl_balance"),
    )
    return agg.select(
        "loan_type", "risk_tier", "total_loans", "delinquent_30plus", "npl_count",
        "total_outstanding", "npl_balance",
        pct("delinquent_30plus", "total_loans").alias("delinquency_rate"),
        pct("npl_balance", "total_outstanding").alias("npl_ratio"),
    )


def delinquency_heatmap(by_tier: DataFrame, tiers=(1, 2, 3, 4, 5)) -> DataFrame:
    """Delinquency rate as loan type x tier, the tiers given explicitly; missing cells 0."""
    rate = lambda tier: F.max(F.when(F.col("risk_tier") == tier, F.col("delinquency_rate")))
    return by_tier.groupBy("loan_type").agg(*[F.coalesce(rate(t), F.lit(0.0)).alias(f"tier_{t}") for t in tiers])


def npl_by_region(loans: DataFrame, customers: DataFrame, alert: Decimal = Decimal("5000000")) -> DataFrame:
    npl = loans.where(rules.active_loan() & F.col("is_npl")).select("customer_id", "outstanding_balance")
    j = npl.join(customers.select("customer_id", "region"), "customer_id", "inner")
    agg = j.groupBy("region").agg(
        F.sum("outstanding_balance").alias("npl_balance"), F.count("*").alias("npl_count")
    )
    return agg.withColumn("alert", F.col("npl_balance") > F.lit(alert))


def portfolio_totals(loans: DataFrame) -> DataFrame:
    agg = loans.where(rules.active_loan()).agg(
        F.count("*").alias("active_loans"), count_if(F.col("is_npl")).alias("npl_loans")
    )
    return agg.withColumn("npl_pct_by_count", pct("npl_loans", "active_loans"))


# ---- reference SQL (portable SQL over the raw tables, used to test the reports) ------------

SEGMENT_DISTRIBUTION_SQL = clean_views("customers") + """
SELECT customer_segment, count(*) AS customer_count FROM c_customers GROUP BY 1
"""

RISK_TIER_DISTRIBUTION_SQL = clean_views("customers") + """
SELECT risk_tier, count(*) AS customer_count FROM c_customers GROUP BY 1
"""

MONTHLY_TRANSACTION_VOLUME_SQL = clean_views("bank_transactions") + """
SELECT strftime(transaction_date, '%Y-%m') AS report_month, count(*) AS txn_count, sum(amount) AS txn_volume
FROM c_bank_transactions WHERE status = 'Completed' GROUP BY 1
"""

LOAN_PORTFOLIO_MIX_SQL = clean_views("loans") + """
, a AS (SELECT loan_type, count(*) AS loan_count, sum(outstanding_balance) AS total_balance FROM c_loans
        WHERE loan_status <> 'Paid Off' GROUP BY 1)
SELECT *, 100.0 * CAST(total_balance AS DOUBLE) / sum(CAST(total_balance AS DOUBLE)) OVER () AS share_pct FROM a
"""

FRAUD_MONTHLY_BY_CATEGORY_SQL = """
SELECT strftime(flag_date, '%Y-%m') AS flag_month, flag_category, count(*) AS total_flags,
       sum(flagged_amount) AS total_flagged_amount, sum(loss_amount) AS total_loss,
       count(*) FILTER (WHERE investigation_status = 'Confirmed Fraud') AS confirmed_count,
       count(*) FILTER (WHERE investigation_status = 'False Positive') AS false_positive_count,
       100.0 * count(*) FILTER (WHERE investigation_status = 'Confirmed Fraud') / count(*) AS precision_pct
FROM risk_fraud_flags GROUP BY 1, 2
"""

FRAUD_LOSS_BY_CATEGORY_SQL = """
SELECT flag_category, sum(loss_amount) AS total_loss, count(*) AS case_count,
       CAST(sum(loss_amount) AS DOUBLE) / count(*) AS avg_loss
FROM risk_fraud_flags WHERE investigation_status = 'Confirmed Fraud' GROUP BY 1
"""

DETECTION_METHOD_EFFECTIVENESS_SQL = """
WITH a AS (SELECT detection_method, count(*) AS cases,
                  count(*) FILTER (WHERE investigation_status = 'Confirmed Fraud') AS confirmed,
                  sum(loss_amount) AS loss,
                  count(*) FILTER (WHERE investigation_status = 'False Positive') AS fp
           FROM risk_fraud_flags GROUP BY 1)
SELECT detection_method, cases, confirmed, loss, 100.0 * confirmed / cases AS precision_pct,
       100.0 - 100.0 * confirmed / cases AS fp_complement_pct, 100.0 * fp / cases AS fp_status_pct,
       100 * (cases - confirmed) >= 25 * cases AS high_fp, 100 * (cases - confirmed) <= 22 * cases AS meets_target
FROM a
"""

MONTHLY_FRAUD_LOSS_SQL = """
SELECT strftime(flag_date, '%Y-%m') AS flag_month, sum(loss_amount) AS total_loss FROM risk_fraud_flags GROUP BY 1
"""

FRAUD_TOTALS_SQL = """
SELECT count(*) FILTER (WHERE investigation_status = 'Confirmed Fraud') AS confirmed_cases,
       sum(loss_amount) AS total_loss FROM risk_fraud_flags
"""

DELINQUENCY_BY_PRODUCT_TIER_SQL = clean_views("loans", "customers") + """
SELECT l.loan_type, c.risk_tier, count(*) AS total_loans,
       count(*) FILTER (WHERE l.days_past_due >= 30) AS delinquent_30plus,
       count(*) FILTER (WHERE l.is_npl) AS npl_count, sum(l.outstanding_balance) AS total_outstanding,
       sum(CASE WHEN l.is_npl THEN l.outstanding_balance ELSE 0 END) AS npl_balance,
       100.0 * count(*) FILTER (WHERE l.days_past_due >= 30) / count(*) AS delinquency_rate,
       100.0 * CAST(sum(CASE WHEN l.is_npl THEN l.outstanding_balance ELSE 0 END) AS DOUBLE)
           / NULLIF(CAST(sum(l.outstanding_balance) AS DOUBLE), 0) AS npl_ratio
FROM c_loans l JOIN c_customers c USING (customer_id) WHERE l.loan_status <> 'Paid Off' GROUP BY 1, 2
"""

NPL_BY_REGION_SQL = clean_views("loans", "customers") + """
SELECT c.region, sum(l.outstanding_balance) AS npl_balance, count(*) AS npl_count,
       sum(l.outstanding_balance) > 5000000 AS alert
FROM c_loans l JOIN c_customers c USING (customer_id) WHERE l.loan_status <> 'Paid Off' AND l.is_npl GROUP BY 1
"""

PORTFOLIO_TOTALS_SQL = clean_views("loans") + """
SELECT count(*) AS active_loans, count(*) FILTER (WHERE is_npl) AS npl_loans,
       100.0 * count(*) FILTER (WHERE is_npl) / NULLIF(count(*), 0) AS npl_pct_by_count
FROM c_loans WHERE loan_status <> 'Paid Off'
"""

DELINQUENCY_HEATMAP_SQL = clean_views("loans", "customers") + """
, r AS (SELECT l.loan_type, c.risk_tier, 100.0 * count(*) FILTER (WHERE l.days_past_due >= 30) / count(*) AS rate
        FROM c_loans l JOIN c_customers c USING (customer_id) WHERE l.loan_status <> 'Paid Off' GROUP BY 1, 2)
SELECT loan_type, coalesce(max(rate) FILTER (WHERE risk_tier = 1), 0) AS tier_1,
       coalesce(max(rate) FILTER (WHERE risk_tier = 2), 0) AS tier_2,
       coalesce(max(rate) FILTER (WHERE risk_tier = 3), 0) AS tier_3,
       coalesce(max(rate) FILTER (WHERE risk_tier = 4), 0) AS tier_4,
       coalesce(max(rate) FILTER (WHERE risk_tier = 5), 0) AS tier_5
FROM r GROUP BY 1
"""
