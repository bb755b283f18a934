"""KPI reports over the cleaned mart: liquidity, revenue, cost, credit risk, fraud, channels
and branch performance.

Every report takes DataFrames and returns a DataFrame. Children of a customer (loans, cards,
transactions, flags) are aggregated per customer before they meet the customer table, so a
customer with many children never multiplies another child's sums, and the hot customer key
reaches the join as a handful of pre-aggregated rows instead of a tenth of all transactions.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.functions import rules
from ledgerframe.functions.dates import in_last_months, month_label, month_window
from ledgerframe.functions.numeric import mean, pct, ratio
from ledgerframe.functions.rules import count_if
from ledgerframe.functions.sql_views import clean_views, ym


def _zero() -> Column:
    return F.lit(Decimal("0.00"))


def _sum_where(cond: Column, value: str) -> Column:
    return F.sum(F.when(cond, F.col(value)).otherwise(_zero()))


def band_status(num: Column, den: Column, lo: Decimal, hi: Decimal,
                below: str, within: str, above: str) -> Column:
    """Status of num / den against [lo, hi], decided on exact decimals; null when den is 0 or null."""
    lo_c, hi_c = F.lit(lo), F.lit(hi)
    pos = den > 0
    ge_lo = F.when(pos, num >= lo_c * den).otherwise(num <= lo_c * den)
    le_hi = F.when(pos, num <= hi_c * den).otherwise(num >= hi_c * den)
    return (
        F.when(den.isNull() | (den == 0), F.lit(None).cast("string"))
        .when(ge_lo & le_hi, within)
        .when(~le_hi, above)
        .otherwise(below)
    )


def at_most(num: Column, den: Column, limit: Decimal) -> Column:
    """num / den <= limit, exactly, for any sign of den; null when den is 0 or null."""
    lim = F.lit(limit)
    return (
        F.when(den.isNull() | (den == 0), F.lit(None).cast("boolean"))
        .when(den > 0, num <= lim * den)
        .otherwise(num >= lim * den)
    )


def loan_to_deposit_monthly(loans: DataFrame, txns: DataFrame) -> DataFrame:
    """Open-loan balance by origination month against completed deposits by transaction month."""
    lo = (
        loans.where(rules.open_loan())
        .groupBy(month_label("origination_date").alias("report_month"))
        .agg(F.sum("outstanding_balance").alias("total_outstanding_loans"))
    )
    dep = (
        txns.where(rules.deposit())
        .groupBy(month_label("transaction_date").alias("report_month"))
        .agg(F.sum("amount").alias("total_deposits"))
    )
    j = lo.join(dep, "report_month", "inner")
    num, den = F.col("total_outstanding_loans"), F.col("total_deposits")
    return j.select(
        "report_month",
        "total_outstanding_loans",
        "total_deposits",
        pct(num, den).alias("ldr_pct"),
        band_status(num, den, rules.LDR_LOW, rules.LDR_HIGH,
                    "Below Target — Underutilized", "Within Target",
                    "Above Target — Review Liquidity").alias("ldr_status"),
    )


def revenue_by_product(loans: DataFrame) -> DataFrame:
    """Estimated interest income of open loans with a known rate, by product."""
    agg = (
        loans.where(rules.open_loan() & F.col("interest_rate").isNotNull())
        .groupBy(F.col("loan_type").alias("product_line"))
        .agg(
            F.count("*").alias("loan_count"),
            F.sum("loan_amount").alias("total_originated"),
            F.sum("outstanding_balance").alias("total_outstanding"),
            mean("interest_rate").alias("avg_interest_rate"),
            F.sum(F.col("outstanding_balance") * F.col("interest_rate")).alias("_income"),
        )
    )
    # The grand total runs over the aggregated rows: one per product.
    total = F.sum("total_outstanding").over(Window.partitionBy())
    return agg.select(
        "product_line", "loan_count", "total_originated", "total_outstanding", "avg_interest_rate",
        F.col("_income").cast("double").alias("est_annual_interest_income"),
        pct(F.col("total_outstanding"), total).alias("portfolio_share_pct"),
    )


def cost_to_income_by_region(perf: DataFrame, as_of, months: int = 12) -> DataFrame:
    rows = perf.where(month_window("report_month", as_of, months))
    agg = rows.groupBy("region").agg(
        F.sum("operating_expenses").alias("total_opex"),
        F.sum(rules.revenue()).alias("_income"),
    )
    opex, inc = F.col("total_opex"), F.col("_income")
    eff = at_most(opex, inc, rules.COST_TO_INCOME_LIMIT)
    return agg.select(
        "region",
        "total_opex",
        inc.cast("double").alias("est_net_interest_income"),
        pct(opex, inc).alias("cost_to_income_ratio_pct"),
        F.when(eff.isNull(), F.lit(None).cast("string"))
        .when(eff, "Efficient")
        .otherwise("Above Threshold — Investigate")
        .alias("efficiency_status"),
    )


def _customer_attrs(customers: DataFrame, *cols: str) -> DataFrame:
    return customers.select("customer_id", *cols)


def delinquency_by_product_region(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Active-loan delinquency (30+ days past due) by product and the customer's region."""
    act = loans.where(rules.active_loan()).select(
        "customer_id", "loan_type", "days_past_due", "outstanding_balance"
    )
    j = act.join(_customer_attrs(customers, "region"), "customer_id", "inner")
    agg = j.groupBy("loan_type", "region").agg(
        F.count("*").alias("total_loans"),
        count_if(rules.delinquent()).alias("delinquent_loans"),
        _sum_where(rules.delinquent(), "outstanding_balance").alias("delinquent_balance"),
        F.sum("outstanding_balance").alias("total_outstanding"),
    )
    return agg.select(
        "loan_type", "region", "total_loans", "delinquent_loans", "delinquent_balance",
        "total_outstanding",
        pct("delinquent_loans", "total_loans").alias("delinquency_rate_pct"),
        pct("delinquent_balance", "total_outstanding").alias("delinquent_balance_pct"),
    )


def npl_by_product(loans: DataFrame) -> DataFrame:
    """Non-performing balance and ratio over all loans by product, against the 1.8% target."""
    agg = loans.groupBy("loan_type").agg(
        F.count("*").alias("total_loans"),
        F.sum("loan_amount").alias("total_originated"),
        F.sum("outstanding_balance").alias("total_outstanding"),
        _sum_where(F.col("is_npl"), "outstanding_balance").alias("npl_balance"),
    )
    npl, tot = F.col("npl_balance"), F.col("total_outstanding")
    ok = at_most(npl, tot, rules.NPL_TARGET)
    return agg.select(
        "loan_type", "total_loans", "total_originated", "total_outstanding", "npl_balance",
        pct(npl, tot).alias("npl_ratio_pct"),
        F.when(ok.isNull(), F.lit(None).cast("string"))
        .when(ok, "Within Threshold")
        .otherwise("ALERT — Exceeds 1.8% NPL Target")
        .alias("npl_status"),
    )


def fraud_trend(flags: DataFrame, as_of, months: int = 12) -> DataFrame:
    rows = flags.where(in_last_months("flag_date", as_of, months))
    agg = rows.groupBy(
        month_label("flag_date").alias("flag_month"), "flag_category", "detection_method"
    ).agg(
        F.count("*").alias("total_flags"),
        count_if(rules.confirmed()).alias("confirmed_fraud_count"),
        F.sum("flagged_amount").alias("total_flagged_amount"),
        F.sum("loss_amount").alias("total_loss"),
        mean("loss_amount").alias("avg_loss_per_case"),
    )
    return agg.withColumn(
        "fraud_confirmation_rate_pct", pct("confirmed_fraud_count", "total_flags")
    )


def risk_concentration(customers: DataFrame) -> DataFrame:
    act = customers.where(F.col("is_active"))
    agg = act.groupBy("risk_tier", "customer_segment", "region").agg(
        F.count("*").alias("customer_count"),
        mean("credit_score").alias("avg_credit_score"),
        mean("annual_income").alias("avg_annual_income"),
    )
    total = F.sum("customer_count").over(Window.partitionBy())
    return agg.withColumn("pct_of_total_customers", pct(F.col("customer_count"), total))


def branch_attainment_ranking(perf: DataFrame, branches: DataFrame, as_of, months: int = 6) -> DataFrame:
    rows = perf.where(month_window("report_month", as_of, months))
    br = branches.where(F.col("is_active")).select("branch_id", "city", "state", "branch_type")
    j = rows.drop("state").join(br, "branch_id", "inner")
    agg = j.groupBy("branch_id", "city", "state", "region", "branch_type").agg(
        mean("deposit_attainment").alias("_att"),
        F.sum("actual_deposits").alias("total_actual_deposits"),
        F.sum("deposit_target").alias("total_deposit_target"),
        F.sum("new_accounts_opened").cast("bigint").alias("total_new_accounts"),
        F.sum("loan_originations").cast("bigint").alias("total_loan_originations"),
        mean("csat_score").alias("avg_csat"),
        mean("sla_adherence_rate").alias("_sla"),
    )
    w = Window.partitionBy("region").orderBy(F.col("_att").desc())
    return agg.select(
        "branch_id", "city", "state", "region", "branch_type",
        (F.lit(100.0) * F.col("_att")).alias("avg_attainment_pct"),
        "total_actual_deposits", "total_deposit_target", "total_new_accounts",
        "total_loan_originations", "avg_csat",
        (F.lit(100.0) * F.col("_sla")).alias("avg_sla_pct"),
        F.rank().over(w).alias("regional_rank"),
    )


def digital_channel_split(txns: DataFrame, as_of, months: int = 12) -> DataFrame:
    rows = txns.where(rules.completed() & in_last_months("transaction_date", as_of, months))
    agg = rows.groupBy(month_label("transaction_date").alias("report_month")).agg(
        count_if(rules.digital()).alias("digital_txn_count"),
        count_if(rules.physical()).alias("branch_txn_count"),
        F.count("*").alias("total_txn_count"),
        _sum_where(rules.digital(), "amount").alias("digital_txn_volume"),
        F.sum("amount").alias("total_txn_volume"),
    )
    return agg.select(
        "report_month", "digital_txn_count", "branch_txn_count", "total_txn_count",
        pct("digital_txn_count", "total_txn_count").alias("digital_adoption_pct"),
        "digital_txn_volume", "total_txn_volume",
    )


def open_loans_per_customer(loans: DataFrame) -> DataFrame:
    return loans.where(rules.open_loan()).groupBy("customer_id").agg(
        F.sum("outstanding_balance").alias("_open_balance"),
        F.count("*").alias("_open_loans"),
    )


def active_card_util_per_customer(cards: DataFrame) -> DataFrame:
    return cards.where(F.col("is_active")).groupBy("customer_id").agg(
        F.sum("utilization_rate").alias("_util_sum"),
        F.count("utilization_rate").alias("_util_n"),
    )


def segment_summary(customers: DataFrame, loans: DataFrame, cards: DataFrame) -> DataFrame:
    """Active customers by segment and tier; loans and cards are reduced per customer first."""
    act = customers.where(F.col("is_active")).select(
        "customer_id", "customer_segment", "risk_tier", "annual_income", "credit_score",
        "num_products", "is_digital_customer",
    )
    j = act.join(open_loans_per_customer(loans), "customer_id", "left").join(
        active_card_util_per_customer(cards), "customer_id", "left"
    )
    agg = j.groupBy("customer_segment", "risk_tier").agg(
        F.count("*").alias("customer_count"),
        mean("annual_income").alias("avg_income"),
        mean("credit_score").alias("avg_credit_score"),
        mean("num_products").alias("avg_products_held"),
        F.coalesce(F.sum("_open_balance"), _zero()).cast("decimal(28,2)").alias("total_loan_exposure"),
        F.sum("_open_balance").alias("_bal"),
        F.sum("_open_loans").alias("_nl"),
        F.sum("_util_sum").alias("_us"),
        F.sum("_util_n").alias("_un"),
        count_if(F.col("is_digital_customer")).alias("_dig"),
    )
    return agg.select(
        "customer_segment", "risk_tier", "customer_count", "avg_income", "avg_credit_score",
        "avg_products_held", "total_loan_exposure",
        ratio("_bal", "_nl").alias("avg_loan_balance"),
        pct("_us", "_un").alias("avg_cc_utilization_pct"),
        pct("_dig", "customer_count").alias("digital_adoption_pct"),
    )


def high_utilization_alerts(cards: DataFrame, customers: DataFrame, as_of) -> DataFrame:
    c = cards.where(
        F.col("is_active") & rules.high_util() & ~F.col("payment_status").isin("Charge-Off", "Closed")
    )
    cust = customers.where(F.col("is_active")).select(
        "customer_id", "customer_segment", "risk_tier", "region"
    )
    j = c.join(cust, "customer_id", "inner")
    return j.select(
        "card_id", "customer_id", "customer_segment", "risk_tier", "region", "card_type",
        "credit_limit", "current_balance",
        (F.lit(100.0) * F.col("utilization_rate").cast("double")).alias("utilization_pct"),
        "payment_status",
        F.datediff(F.lit(as_of).cast("date"), F.col("open_date")).alias("account_age_days"),
    )


def completed_by_customer_month(txns: DataFrame) -> DataFrame:
    """Completed transactions pre-aggregated per customer and month (map-side combined)."""
    return txns.where(rules.completed()).groupBy(
        "customer_id", month_label("transaction_date").alias("report_month")
    ).agg(
        F.count("*").alias("txn_count"),
        F.sum("amount").alias("txn_volume"),
        count_if(F.col("is_fraud_flag")).alias("fraud_flags"),
    )


def rolling_volume_by_region(txns: DataFrame, customers: DataFrame) -> DataFrame:
    pre = completed_by_customer_month(txns)
    j = pre.join(_customer_attrs(customers, "region"), "customer_id", "inner")
    agg = j.groupBy("region", "report_month").agg(
        F.sum("txn_count").cast("bigint").alias("txn_count"),
        F.sum("txn_volume").cast("decimal(28,2)").alias("txn_volume"),
        F.sum("fraud_flags").cast("bigint").alias("fraud_flags"),
    )
    w = Window.partitionBy("region").orderBy("report_month")
    prior = F.lag("txn_volume", 1).over(w)
    return agg.select(
        "region", "report_month", "txn_count", "txn_volume", "fraud_flags",
        (F.sum("txn_volume").over(w.rowsBetween(-2, 0)).cast("double")
         / F.count("txn_volume").over(w.rowsBetween(-2, 0))).alias("rolling_3mo_avg_volume"),
        prior.alias("prior_month_volume"),
        (F.col("txn_volume") - prior).cast("decimal(29,2)").alias("mom_change"),
    )


def fraud_loss_ytd(flags: DataFrame) -> DataFrame:
    agg = flags.groupBy(month_label("flag_date").alias("flag_month")).agg(
        F.year(F.min("flag_date")).alias("flag_year"),
        F.count("*").alias("flag_count"),
        count_if(rules.confirmed()).alias("confirmed_count"),
        F.sum("loss_amount").alias("monthly_loss"),
    )
    w = Window.partitionBy("flag_year").orderBy("flag_month")
    return agg.select(
        "flag_month", "flag_year", "flag_count", "confirmed_count", "monthly_loss",
        F.sum("monthly_loss").over(w.rowsBetween(Window.unboundedPreceding, 0))
        .cast("decimal(38,2)").alias("ytd_cumulative_loss"),
        F.rank().over(Window.partitionBy("flag_year").orderBy(F.col("monthly_loss").desc()))
        .alias("loss_rank_in_year"),
    )


def branch_quartiles(perf: DataFrame, as_of, months: int = 6) -> DataFrame:
    rows = perf.where(month_window("report_month", as_of, months))
    agg = rows.groupBy("branch_id").agg(
        mean("deposit_attainment").alias("_att"),
        mean("csat_score").alias("avg_csat"),
        F.sum("loan_originations").cast("bigint").alias("total_loan_originations"),
    )
    # One row per branch: the ordering window covers the aggregated rows only.
    order = Window.orderBy(F.col("_att").desc(), F.col("branch_id").asc())
    by_value = Window.orderBy(F.col("_att").desc())
    return agg.select(
        "branch_id",
        F.col("_att").alias("avg_attainment"),
        "avg_csat",
        "total_loan_originations",
        F.ntile(4).over(order).alias("performance_quartile"),
        F.percent_rank().over(by_value).alias("performance_percentile"),
    )


def flags_by_transaction_customer(flags: DataFrame, txns: DataFrame) -> DataFrame:
    """Flags attributed to the customer of their transaction, aggregated per customer.

    Flags are first reduced per transaction id, then meet the (id, customer) projection of
    the transactions; only two transaction columns are shuffled.
    """
    per_txn = flags.groupBy("transaction_id").agg(
        F.count("*").alias("_flags"), F.sum("loss_amount").alias("_loss")
    )
    t = txns.select("transaction_id", "customer_id")
    return per_txn.join(t, "transaction_id", "inner").groupBy("customer_id").agg(
        F.sum("_flags").alias("_flags"), F.sum("_loss").alias("_loss")
    )


def loans_per_customer(loans: DataFrame) -> DataFrame:
    return loans.groupBy("customer_id").agg(
        F.count("*").alias("_loans"),
        _sum_where(F.col("is_npl"), "outstanding_balance").alias("_npl_bal"),
        F.sum("outstanding_balance").alias("_bal"),
    )


def state_risk_heatmap(customers: DataFrame, loans: DataFrame, txns: DataFrame,
                       flags: DataFrame) -> DataFrame:
    act = customers.where(F.col("is_active")).select(
        "customer_id", "state", "region", "risk_tier", "credit_score"
    )
    j = act.join(loans_per_customer(loans), "customer_id", "left").join(
        flags_by_transaction_customer(flags, txns), "customer_id", "left"
    )
    agg = j.groupBy("state", "region").agg(
        F.count("*").alias("total_customers"),
        F.coalesce(F.sum("_loans"), F.lit(0)).cast("bigint").alias("total_loans"),
        F.coalesce(F.sum("_npl_bal"), _zero()).cast("decimal(28,2)").alias("npl_balance"),
        F.coalesce(F.sum("_bal"), _zero()).cast("decimal(28,2)").alias("total_loan_balance"),
        F.coalesce(F.sum("_flags"), F.lit(0)).cast("bigint").alias("fraud_flags"),
        F.coalesce(F.sum("_loss"), _zero()).cast("decimal(28,2)").alias("total_fraud_loss"),
        mean("risk_tier").alias("avg_risk_tier"),
        mean("credit_score").alias("avg_credit_score"),
    )
    return agg.select(
        "state", "region", "total_customers", "total_loans", "npl_balance", "total_loan_balance",
        pct("npl_balance", "total_loan_balance").alias("npl_ratio_pct"),
        "fraud_flags", "total_fraud_loss", "avg_risk_tier", "avg_credit_score",
    )


# ---- reference SQL (portable SQL over the raw tables, used to test the reports) ------------

LOAN_TO_DEPOSIT_MONTHLY_SQL = clean_views("loans", "bank_transactions") + f"""
, lo AS (SELECT {ym('origination_date')} AS report_month, sum(outstanding_balance) AS total_outstanding_loans
         FROM c_loans WHERE loan_status NOT IN ('Paid Off', 'Written Off') GROUP BY 1),
dep AS (SELECT {ym('transaction_date')} AS report_month, sum(amount) AS total_deposits
        FROM c_bank_transactions WHERE status = 'Completed' AND transaction_type IN ('Deposit', 'Direct Deposit')
        GROUP BY 1)
SELECT report_month, total_outstanding_loans, total_deposits,
       100.0 * CAST(total_outstanding_loans AS DOUBLE) / NULLIF(CAST(total_deposits AS DOUBLE), 0) AS ldr_pct,
       CASE WHEN total_deposits = 0 THEN NULL
            WHEN total_outstanding_loans >= 0.70 * total_deposits AND total_outstanding_loans <= 0.80 * total_deposits
                 THEN 'Within Target'
            WHEN total_outstanding_loans > 0.80 * total_deposits THEN 'Above Target — Review Liquidity'
            ELSE 'Below Target — Underutilized' END AS ldr_status
FROM lo JOIN dep USING (report_month)
"""

REVENUE_BY_PRODUCT_SQL = clean_views("loans") + """
, a AS (SELECT loan_type AS product_line, count(*) AS loan_count, sum(loan_amount) AS total_originated,
               sum(outstanding_balance) AS total_outstanding, avg(CAST(interest_rate AS DOUBLE)) AS avg_interest_rate,
               CAST(sum(outstanding_balance * interest_rate) AS DOUBLE) AS est_annual_interest_income
        FROM c_loans WHERE loan_status NOT IN ('Paid Off', 'Written Off') AND interest_rate IS NOT NULL GROUP BY 1)
SELECT *, 100.0 * CAST(total_outstanding AS DOUBLE) / sum(CAST(total_outstanding AS DOUBLE)) OVER () AS portfolio_share_pct
FROM a
"""

COST_TO_INCOME_BY_REGION_SQL = """
SELECT region, sum(operating_expenses) AS total_opex,
       CAST(sum(actual_deposits * 0.032) AS DOUBLE) AS est_net_interest_income,
       100.0 * CAST(sum(operating_expenses) AS DOUBLE) / NULLIF(CAST(sum(actual_deposits * 0.032) AS DOUBLE), 0)
           AS cost_to_income_ratio_pct,
       CASE WHEN sum(actual_deposits * 0.032) = 0 THEN NULL
            WHEN sum(operating_expenses) <= 0.58 * sum(actual_deposits * 0.032) THEN 'Efficient'
            ELSE 'Above Threshold — Investigate' END AS efficiency_status
FROM branch_performance WHERE report_month BETWEEN '2025-03' AND '2026-03' GROUP BY region
"""

DELINQUENCY_BY_PRODUCT_REGION_SQL = clean_views("loans", "customers") + """
SELECT l.loan_type, c.region, count(*) AS total_loans,
       count(*) FILTER (WHERE l.days_past_due >= 30) AS delinquent_loans,
       sum(CASE WHEN l.days_past_due >= 30 THEN l.outstanding_balance ELSE 0 END) AS delinquent_balance,
       sum(l.outstanding_balance) AS total_outstanding,
       100.0 * count(*) FILTER (WHERE l.days_past_due >= 30) / count(*) AS delinquency_rate_pct,
       100.0 * CAST(sum(CASE WHEN l.days_past_due >= 30 THEN l.outstanding_balance ELSE 0 END) AS DOUBLE)
           / NULLIF(CAST(sum(l.outstanding_balance) AS DOUBLE), 0) AS delinquent_balance_pct
FROM c_loans l JOIN c_customers c USING (customer_id)
WHERE l.loan_status <> 'Paid Off' GROUP BY 1, 2
"""

NPL_BY_PRODUCT_SQL = clean_views("loans") + """
, a AS (SELECT loan_type, count(*) AS total_loans, sum(loan_amount) AS total_originated,
               sum(outstanding_balance) AS total_outstanding,
               sum(CASE WHEN is_npl THEN outstanding_balance ELSE 0 END) AS npl_balance
        FROM c_loans GROUP BY 1)
SELECT *, 100.0 * CAST(npl_balance AS DOUBLE) / NULLIF(CAST(total_outstanding AS DOUBLE), 0) AS npl_ratio_pct,
       CASE WHEN total_outstanding = 0 THEN NULL WHEN npl_balance <= 0.018 * total_outstanding
            THEN 'Within Threshold' ELSE 'ALERT — Exceeds 1.8% NPL Target' END AS npl_status
FROM a
"""

FRAUD_TREND_SQL = """
SELECT strftime(flag_date, '%Y-%m') AS flag_month, flag_category, detection_method, count(*) AS total_flags,
       count(*) FILTER (WHERE investigation_status = 'Confirmed Fraud') AS confirmed_fraud_count,
       sum(flagged_amount) AS total_flagged_amount, sum(loss_amount) AS total_loss,
       avg(CAST(loss_amount AS DOUBLE)) AS avg_loss_per_case,
       100.0 * count(*) FILTER (WHERE investigation_status = 'Confirmed Fraud') / count(*) AS fraud_confirmation_rate_pct
FROM risk_fraud_flags WHERE flag_date > DATE '2025-03-31' AND flag_date <= DATE '2026-03-31' GROUP BY 1, 2, 3
"""

RISK_CONCENTRATION_SQL = clean_views("customers") + """
, a AS (SELECT risk_tier, customer_segment, region, count(*) AS customer_count,
               avg(CAST(credit_score AS DOUBLE)) AS avg_credit_score,
               avg(CAST(annual_income AS DOUBLE)) AS avg_annual_income
        FROM c_customers WHERE is_active GROUP BY 1, 2, 3)
SELECT *, 100.0 * customer_count / sum(customer_count) OVER () AS pct_of_total_customers FROM a
"""

BRANCH_ATTAINMENT_RANKING_SQL = """
, a AS (SELECT p.branch_id, b.city, b.state, p.region, b.branch_type,
               avg(CAST(p.deposit_attainment AS DOUBLE)) AS att,
               sum(p.actual_deposits) AS total_actual_deposits, sum(p.deposit_target) AS total_deposit_target,
               sum(p.new_accounts_opened) AS total_new_accounts, sum(p.loan_originations) AS total_loan_originations,
               avg(CAST(p.csat_score AS DOUBLE)) AS avg_csat, avg(CAST(p.sla_adherence_rate AS DOUBLE)) AS sla
        FROM branch_performance p JOIN branches b ON p.branch_id = b.branch_id
        WHERE p.report_month BETWEEN '2025-09' AND '2026-03' AND b.is_active GROUP BY 1, 2, 3, 4, 5)
SELECT branch_id, city, state, region, branch_type, 100.0 * att AS avg_attainment_pct, total_actual_deposits,
       total_deposit_target, total_new_accounts, total_loan_originations, avg_csat, 100.0 * sla AS avg_sla_pct,
       rank() OVER (PARTITION BY region ORDER BY att DESC) AS regional_rank
FROM a
""".replace("\n, a AS", "WITH a AS", 1)

DIGITAL_CHANNEL_SPLIT_SQL = clean_views("bank_transactions") + """
SELECT strftime(transaction_date, '%Y-%m') AS report_month,
       count(*) FILTER (WHERE channel IN ('Mobile App', 'Online Banking')) AS digital_txn_count,
       count(*) FILTER (WHERE channel IN ('Branch', 'ATM')) AS branch_txn_count,
       count(*) AS total_txn_count,
       100.0 * count(*) FILTER (WHERE channel IN ('Mobile App', 'Online Banking')) / count(*) AS digital_adoption_pct,
       sum(CASE WHEN channel IN ('Mobile App', 'Online Banking') THEN amount ELSE 0 END) AS digital_txn_volume,
       sum(amount) AS total_txn_volume
FROM c_bank_transactions
WHERE status = 'Completed' AND transaction_date > DATE '2025-03-31' AND transaction_date <= DATE '2026-03-31'
GROUP BY 1
"""

SEGMENT_SUMMARY_SQL = clean_views("customers", "loans", "credit_cards") + """
, lo AS (SELECT customer_id, sum(outstanding_balance) AS bal, count(*) AS n FROM c_loans
         WHERE loan_status NOT IN ('Paid Off', 'Written Off') GROUP BY 1),
ca AS (SELECT customer_id, sum(utilization_rate) AS us, count(utilization_rate) AS un FROM c_credit_cards
       WHERE is_active GROUP BY 1)
SELECT c.customer_segment, c.risk_tier, count(*) AS customer_count,
       avg(CAST(c.annual_income AS DOUBLE)) AS avg_income, avg(CAST(c.credit_score AS DOUBLE)) AS avg_credit_score,
       avg(CAST(c.num_products AS DOUBLE)) AS avg_products_held, coalesce(sum(lo.bal), 0) AS total_loan_exposure,
       CAST(sum(lo.bal) AS DOUBLE) / NULLIF(sum(lo.n), 0) AS avg_loan_balance,
       100.0 * CAST(sum(ca.us) AS DOUBLE) / NULLIF(sum(ca.un), 0) AS avg_cc_utilization_pct,
       100.0 * count(*) FILTER (WHERE c.is_digital_customer) / count(*) AS digital_adoption_pct
FROM c_customers c LEFT JOIN lo USING (customer_id) LEFT JOIN ca USING (customer_id)
WHERE c.is_active GROUP BY 1, 2
"""

HIGH_UTILIZATION_ALERTS_SQL = clean_views("credit_cards", "customers") + """
SELECT k.card_id, k.customer_id, c.customer_segment, c.risk_tier, c.region, k.card_type, k.credit_limit,
       k.current_balance, 100.0 * CAST(k.utilization_rate AS DOUBLE) AS utilization_pct, k.payment_status,
       datediff('day', k.open_date, DATE '2026-03-31') AS account_age_days
FROM c_credit_cards k JOIN c_customers c USING (customer_id)
WHERE k.is_active AND k.utilization_rate > 0.80 AND k.payment_status NOT IN ('Charge-Off', 'Closed') AND c.is_active
"""

ROLLING_VOLUME_BY_REGION_SQL = clean_views("bank_transactions", "customers") + """
, a AS (SELECT c.region, strftime(t.transaction_date, '%Y-%m') AS report_month, count(*) AS txn_count,
               sum(t.amount) AS txn_volume, count(*) FILTER (WHERE t.is_fraud_flag) AS fraud_flags
        FROM c_bank_transactions t JOIN c_customers c USING (customer_id)
        WHERE t.status = 'Completed' GROUP BY 1, 2)
SELECT region, report_month, txn_count, txn_volume, fraud_flags,
       avg(CAST(txn_volume AS DOUBLE)) OVER (PARTITION BY region ORDER BY report_month
                                            ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_3mo_avg_volume,
       lag(txn_volume) OVER (PARTITION BY region ORDER BY report_month) AS prior_month_volume,
       txn_volume - lag(txn_volume) OVER (PARTITION BY region ORDER BY report_month) AS mom_change
FROM a
"""

FRAUD_LOSS_YTD_SQL = """
WITH a AS (SELECT strftime(flag_date, '%Y-%m') AS flag_month, year(min(flag_date)) AS flag_year, count(*) AS flag_count,
                  count(*) FILTER (WHERE investigation_status = 'Confirmed Fraud') AS confirmed_count,
                  sum(loss_amount) AS monthly_loss
           FROM risk_fraud_flags GROUP BY 1)
SELECT *, sum(monthly_loss) OVER (PARTITION BY flag_year ORDER BY flag_month ROWS BETWEEN UNBOUNDED PRECEDING
                                  AND CURRENT ROW) AS ytd_cumulative_loss,
       rank() OVER (PARTITION BY flag_year ORDER BY monthly_loss DESC) AS loss_rank_in_year
FROM a
"""

BRANCH_QUARTILES_SQL = """
WITH a AS (SELECT branch_id, avg(CAST(deposit_attainment AS DOUBLE)) AS avg_attainment,
                  avg(CAST(csat_score AS DOUBLE)) AS avg_csat, sum(loan_originations) AS total_loan_originations
           FROM branch_performance WHERE report_month BETWEEN '2025-09' AND '2026-03' GROUP BY 1)
SELECT *, ntile(4) OVER (ORDER BY avg_attainment DESC, branch_id) AS performance_quartile,
       percent_rank() OVER (ORDER BY avg_attainment DESC) AS performance_percentile
FROM a
"""

STATE_RISK_HEATMAP_SQL = clean_views("customers", "loans", "bank_transactions", "risk_fraud_flags") + """
, lo AS (SELECT customer_id, count(*) AS n, sum(CASE WHEN is_npl THEN outstanding_balance ELSE 0 END) AS npl,
                sum(outstanding_balance) AS bal FROM c_loans GROUP BY 1),
fl AS (SELECT t.customer_id, count(*) AS n, sum(f.loss_amount) AS loss
       FROM c_risk_fraud_flags f JOIN c_bank_transactions t USING (transaction_id) GROUP BY 1)
SELECT c.state, c.region, count(*) AS total_customers, coalesce(sum(lo.n), 0) AS total_loans,
       coalesce(sum(lo.npl), 0) AS npl_balance, coalesce(sum(lo.bal), 0) AS total_loan_balance,
       100.0 * CAST(coalesce(sum(lo.npl), 0) AS DOUBLE) / NULLIF(CAST(coalesce(sum(lo.bal), 0) AS DOUBLE), 0)
           AS npl_ratio_pct,
       coalesce(sum(fl.n), 0) AS fraud_flags, coalesce(sum(fl.loss), 0) AS total_fraud_loss,
       avg(CAST(c.risk_tier AS DOUBLE)) AS avg_risk_tier, avg(CAST(c.credit_score AS DOUBLE)) AS avg_credit_score
FROM c_customers c LEFT JOIN lo USING (customer_id) LEFT JOIN fl USING (customer_id)
WHERE c.is_active GROUP BY 1, 2
"""
