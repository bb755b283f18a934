"""The analytics run (six headed CSV reports) and the daily refresh.

The daily refresh loads the raw tables into a new stored version, cleans it into a new
cleaned version, validates the stored rows, then rebuilds every report and dashboard feed
from the stored versions, so each report reads cleaned Parquet instead of re-cleaning.
"""

from __future__ import annotations

import inspect

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerframe.operators import analytics, cleaning, forecast, segmentation, stats
from ledgerframe.plans import dashboards, jobs, refresh
from ledgerframe.sources.mart import Mart, write_report
from ledgerframe.sources.store import VersionedStore, materialize


def analytics_reports(spark: SparkSession, cleaned: Mart, assigned: DataFrame, out_dir: str) -> DataFrame:
    """Credit risk by product and tier, confirmed fraud loss by category, customer clusters
    and their profiles, the deposit forecast and the feature correlations, each written as
    one headed CSV file. `assigned` holds the customers' clusters. Returns (report, path, rows)."""
    assigned = materialize(assigned)
    outputs = {
        "credit_risk_delinquency_summary": analytics.delinquency_by_product_tier(cleaned.loans, cleaned.customers),
        "fraud_loss_by_category": analytics.fraud_loss_by_category(cleaned.risk_fraud_flags),
        "customer_segments": assigned,
        "customer_cluster_profiles": segmentation.cluster_profiles(assigned, cleaned.customers),
        "deposit_forecast_6month": forecast.deposit_forecast(cleaned.bank_transactions),
        "correlation_matrix": stats.correlation_matrix(cleaned.customers),
    }
    rows = []
    for name, df in outputs.items():
        path = f"{out_dir}/{name}"
        write_report(df, path)
        rows.append((name, path, spark.read.option("header", True).csv(path).count()))
    return spark.createDataFrame(rows, "report string, path string, rows bigint")


class StoredSource(jobs.MartSource):
    """The three views of the mart taken from stored versions: raw rows from the loaded
    version, cleaned tables from the cleaned version (tables that cleaning leaves alone come
    from the loaded version)."""

    def __init__(self, spark: SparkSession, loaded: VersionedStore, cleaned: VersionedStore,
                 loaded_version: str, cleaned_version: str):
        super().__init__(spark, loaded.root)
        self.loaded, self.cleaned_store = loaded, cleaned
        self.lv, self.cv = loaded_version, cleaned_version
        self.fitted: DataFrame | None = None

    def raw(self, *tables: str) -> Mart:
        return refresh.read_stored(self.loaded, tables, self.lv)

    def cleaned(self, *tables: str) -> Mart:
        keyed = [t for t in tables if t in cleaning.KEYS]
        rest = [t for t in tables if t not in cleaning.KEYS]
        out = {}
        if keyed:
            m = refresh.read_stored(self.cleaned_store, keyed, self.cv)
            out.update({t: m.table(t) for t in keyed})
        if rest:
            m = refresh.read_stored(self.loaded, rest, self.lv)
            out.update({t: m.table(t) for t in rest})
        return Mart(**out)

    def customers(self) -> DataFrame:
        """The stored rows, which need no second copy."""
        return self.cleaned("customers").customers

    def segments(self) -> DataFrame:
        """Fitted for the first report that asks, and stored for the others."""
        if self.fitted is None:
            path = self.cleaned_store.path(self.cv, "customer_segments")
            super().segments().write.parquet(path)
            self.fitted = self.spark.read.parquet(path)
        return self.fitted


# Reports and dashboard feeds rebuilt by the daily refresh.
REFRESH_REPORTS = [
    "table_row_counts", "find_duplicates", "quality_scorecard", "loans_without_active_customer",
    "orphan_fraud_flags", "over_limit_cards", "npl_flag_mismatch", "region_from_state", "branch_ratios", "card_terms",
    "open_fraud_cases", "loan_to_deposit_monthly", "revenue_by_product", "cost_to_income_by_region",
    "delinquency_by_product_region", "npl_by_product", "fraud_trend", "risk_concentration",
    "branch_attainment_ranking", "digital_channel_split", "segment_summary", "high_utilization_alerts",
    "rolling_volume_by_region", "fraud_loss_ytd", "branch_quartiles", "state_risk_heatmap",
    "segment_distribution", "risk_tier_distribution", "income_histogram", "monthly_transaction_volume",
    "loan_portfolio_mix", "fraud_monthly_by_category", "detection_method_effectiveness", "monthly_fraud_loss",
    "fraud_totals", "delinquency_heatmap", "npl_by_region", "portfolio_totals", "branch_performance_summary",
    "loan_risk_report", "fraud_summary", "customer_360", "deposit_trend", "deposit_forecast_by_region",
    "key_correlations", "kpi_financial", "kpi_risk", "kpi_operations", "kpi_customer", "kpi_time_intelligence",
    "kpi_scorecard", "kpi_by_customer_region", "monthly_measures", "income_quantiles_approx",
    "monthly_active_customers_approx", "customer_risk_profile", "new_account_velocity", "early_warning_outreach",
    "fraud_detection_time", "branch_efficiency", "credit_risk_scores", "wire_fraud_scores", "measure_rollups",
    "loan_book_history", "customer_retention", "income_quantiles_by_slice", "seasonal_deposit_forecast", "load_drift",
    "same_person_customers", "cluster_separation",
    "executive_datasets", "risk_datasets", "branch_datasets", "customer_datasets",
]
DASHBOARDS = {"executive_datasets", "risk_datasets", "branch_datasets", "customer_datasets"}


def dated(job, as_of: str) -> dict[str, str]:
    """The arguments by which a report looks back from a date: a year, or up to its month."""
    values = {"as_of": as_of, "start_month": jobs.months_back(as_of, 11), "end_month": as_of[:7],
              "start": f"{jobs.months_back(as_of, 11)}-01", "end": as_of}
    taken = inspect.signature(job).parameters
    if "end_month" in taken and taken.get("start_month") and taken["start_month"].default == jobs.HISTORY_START:
        del values["start_month"]  # histories start where the mart does
    return {name: value for name, value in values.items() if name in taken}


def rebuild(spark: SparkSession, source: jobs.MartSource, name: str, path: str, as_of: str) -> int:
    """Write a report or dashboard feed as of a date to a new folder; the number of rows.

    The datasets of a feed are written one after the other: the plan of all, with everything that would run
    at once for it, would fill the driver.
    """
    job = getattr(jobs, name)
    if name in DASHBOARDS:
        parts = (dashboards.as_feed({key: df}) for key, df in jobs.dashboard_data(spark, source, name, as_of).items())
    else:
        files = {"out_dir": f"{path}_files"} if "out_dir" in inspect.signature(job).parameters else {}
        parts = [job(spark, source, **dated(job, as_of), **files)]
    total, mode = 0, "errorifexists"
    for part in parts:
        rows = Observation()
        part.observe(rows, F.count("*").alias("n")).write.mode(mode).parquet(path)
        total, mode = total + rows.get["n"], "append"
    return total


def daily_refresh(spark: SparkSession, source_dir: str, root: str, as_of: str = jobs.PERIOD_END) -> DataFrame:
    """Reload, clean, validate and store the mart, then rebuild every report and dashboard feed as of a date.

    Returns one row per step or report: its output path, row count, and `status`, which is `failed`
    where validation found violated key or foreign-key rules. All output lies under `root`.
    """
    loaded = VersionedStore(spark, f"{root}/mart")
    cleaned = VersionedStore(spark, f"{root}/cleaned_mart")
    lres = refresh.load_mart(spark, source_dir, loaded.root, loaded_at=f"{as_of} 00:00:00")
    raw = refresh.read_stored(loaded, None, lres.version)
    cres = refresh.clean_mart(spark, raw, cleaned.root, f"{as_of} 00:00:00")
    run = lres.version
    vres = refresh.validate_mart(spark, raw, f"{root}/validation/{run}")
    src = StoredSource(spark, loaded, cleaned, lres.version, cres.version)
    log = [("load_mart", loaded.path(lres.version, ""), lres.counts.count(), "ok"),
           ("clean_mart", cleaned.path(cres.version, ""), cres.changes.count(), "ok"),
           ("validate_mart", f"{root}/validation/{run}", vres.violations.count(), "ok" if vres.passed else "failed")]
    for name in REFRESH_REPORTS:
        path = f"{root}/reports/{run}/{name}"
        log.append((name, path, rebuild(spark, src, name, path, as_of), "ok"))
    csv = analytics_reports(spark, src.cleaned(*jobs.ALL_TABLES), src.segments(), f"{root}/reports/{run}/csv")
    log += [(r["report"], r["path"], r["rows"], "ok") for r in csv.collect()]
    out = spark.createDataFrame(log, "step string, path string, rows bigint, status string")
    return out.withColumn("as_of", F.lit(as_of).cast("date"))
