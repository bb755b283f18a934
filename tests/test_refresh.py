"""Loading, cleaning, validation and the daily refresh on small copies of the mart."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerframe.operators import cleaning, segmentation
from ledgerframe.plans import daily, dashboards, jobs
from ledgerframe.sources.mart import Mart, parse_text, read_csv_text, read_mart

from builders import make


def test_jobs_report_their_counts(spark, odd, scratch):
    kept = jobs.dedup_keep_first(spark, odd, scratch)
    removed = spark.read.option("header", True).csv(f"{scratch}/transactions_removed").first()
    total = read_mart(spark, odd).bank_transactions.count()
    assert (int(removed.rows_read), int(removed.rows_removed)) == (total, total - kept.count())
    marked = jobs.flag_large_amounts(spark, odd, scratch)
    flagged = spark.read.option("header", True).csv(f"{scratch}/large_amounts_flagged").first()
    assert int(flagged.rows_flagged) == marked.where("amount > 500000").count()


def test_refresh_looks_back_from_its_date(spark, sf0001, scratch, monkeypatch):
    monkeypatch.setattr(daily, "REFRESH_REPORTS", ["fraud_trend", "cost_to_income_by_region", "kpi_time_intelligence",
                                                   "customer_basics", "branch_datasets", "credit_risk_scores"])
    monkeypatch.setattr(daily, "analytics_reports", lambda spark, mart, assigned, out: spark.createDataFrame(
        [("csv", out, 0)], "report string, path string, rows bigint"))
    log = {r.step: r for r in daily.daily_refresh(spark, sf0001, scratch, as_of="2025-06-30").collect()}
    assert all(r.path.startswith(scratch) for r in log.values())
    assert log["validate_mart"].status == "failed"  # the data set has repeated keys
    read = lambda name: spark.read.parquet(log[name].path)
    assert spark.read.parquet(f"{log['credit_risk_scores'].path}_files/model").count() == 7
    months = [r[0] for r in read("fraud_trend").select("flag_month").distinct().collect()]
    assert months and "2024-07" <= min(months) and max(months) <= "2025-06"
    assert read("kpi_time_intelligence").agg({"month": "max"}).first()[0] == "2025-06"
    assert log["fraud_trend"].rows == read("fraud_trend").count()


def test_refresh_fits_segments_once(spark, sf0001, scratch, monkeypatch):
    fits, fit = [], segmentation.fit_kmeans
    monkeypatch.setattr(segmentation, "fit_kmeans", lambda *a, **k: fits.append(a) or fit(a[0], a[1], 2))
    monkeypatch.setattr(daily, "REFRESH_REPORTS", ["customer_datasets", "cluster_separation"])
    log = {r.step: r for r in daily.daily_refresh(spark, sf0001, scratch).collect()}
    assert len(fits) == 1
    read = lambda name: spark.read.option("header", True).option("inferSchema", True).csv(log[name].path)
    segments, customers = read("customer_segments"), jobs.cleaned(spark, sf0001, "customers").customers
    assert log["customer_segments"].rows == segments.count() == customers.dropna(subset=segmentation.SEGMENT_FEATURES).count()
    joined = segments.join(customers, "customer_id").toPandas()
    for r in read("customer_cluster_profiles").collect():
        own = joined[joined.cluster == r.cluster]
        assert r["count"] == len(own) and r.cluster_label == segmentation.CLUSTER_LABELS[r.cluster]
        assert r.avg_credit_score == pytest.approx(own.credit_score.astype(float).mean())
        assert r.avg_income == pytest.approx(own.annual_income.astype(float).mean())
    means = [joined[joined.cluster == c].credit_score.mean() for c in range(4)]
    assert means == sorted(means)
    separation = spark.read.parquet(log["cluster_separation"].path).collect()
    points = segmentation.points(customers).join(segments, "customer_id").toPandas()
    assert len(separation) == 4
    for r in separation:
        own, others = points[points.cluster == r.cluster][segmentation.Z_NAMES].to_numpy(), {o.cluster: o.centre for o in separation if o.cluster != r.cluster}
        assert r["size"] == len(own) and r.centre == pytest.approx(own.mean(axis=0))
        assert r.spread == pytest.approx(np.linalg.norm(own - own.mean(axis=0), axis=1).mean())
        assert r.nearest_distance == pytest.approx(min(np.linalg.norm(np.subtract(r.centre, c)) for c in others.values()))
        assert r.nearest_distance == pytest.approx(np.linalg.norm(np.subtract(r.centre, others[r.nearest_cluster])))


def test_risk_by_state_keeps_flags_of_older_transactions(spark):
    rows = lambda table, *given: make(spark, table, list(given))
    mart = Mart(customers=rows("customers", dict(customer_id="CU1")), branches=rows("branches"), loans=rows("loans"), credit_cards=rows("credit_cards"),
                branch_performance=rows("branch_performance"), bank_transactions=rows("bank_transactions", dict(transaction_id="TX1")),
                risk_fraud_flags=rows("risk_fraud_flags", dict(flag_date=dt.date(2025, 2, 1)), dict(flag_date=dt.date(2024, 12, 1))))
    found = dashboards.risk_datasets(mart, "2025-02-10", {"date_from": "2025-01-31"})
    assert [r.fraud_flags for r in found["npl_by_state"].collect()] == [1]
    assert found["headline"].first().flags_last_30_days == 1


def test_every_refreshed_report_is_a_job():
    assert all(callable(getattr(jobs, name)) for name in daily.REFRESH_REPORTS)
    assert daily.dated(jobs.monthly_measures, "2025-06-30") == {"end_month": "2025-06"}
    assert daily.dated(jobs.branch_performance_summary, "2025-06-30") == {"start_month": "2024-07", "end_month": "2025-06"}


def test_profile_of_two_customers_has_five_parts(spark, sf001):
    m = jobs.cleaned(spark, sf001, "customers", "loans", "credit_cards", "risk_fraud_flags")
    active = m.credit_cards.where("is_active")
    ids = [r[0] for r in m.customers.join(m.loans, "customer_id", "left_semi").join(active, "customer_id", "left_semi").join(
        m.risk_fraud_flags, "customer_id", "left_semi").orderBy("customer_id").select("customer_id").limit(2).collect()]
    rows = jobs.customer_risk_profile(spark, sf001, customer_ids=ids).collect()
    assert {r.customer_id for r in rows} == set(ids)
    for i in ids:
        assert {r.part for r in rows if r.customer_id == i} == {"basics", "loans", "cards", "recent_transactions", "fraud_history"}


def test_filling_nulls_moves_no_row(spark, sf001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        filled = cleaning.impute_annual_income(read_mart(spark, sf001).customers)
        plan = filled._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Join" not in plan.split("scalar-subquery")[0]


@pytest.mark.parametrize("note,end,tasks", [('say "hi", twice', "\n", 2), ("windows", "\r\n", 2), ("two\nlines", "\n", 1), ("a\rreturn", "\n", 1)])
def test_large_csv_files_are_divided_among_tasks(spark, scratch, note, end, tasks):
    quoted = '"' + note.replace('"', '""') + '"'
    with open(f"{scratch}/notes.csv", "w", newline="") as f:
        f.write(end.join(["id,note,size", *[f'{i},{quoted},5' for i in range(400)], '400,,5" pipe' if tasks == 1 else "400,,", ""]))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        text = read_csv_text(spark, scratch, "notes")
        rows = sorted(text.collect(), key=lambda r: int(r.id))
        assert min(text.rdd.getNumPartitions(), 2) == tasks
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [tuple(r) for r in rows] == [(str(i), note, "5") for i in range(400)] + [("400", None, '5" pipe' if tasks == 1 else None)]


def test_csv_fields_that_do_not_fit_become_null(spark):
    fields = [("720.0", "smallint", 720), ("720.5", "smallint", None), ("99999", "smallint", None), ("n/a", "smallint", None),
              ("0", "boolean", False), ("yes", "boolean", None), ("NA", "string", "NA"), (" é ", "string", " é "), ("", "string", None),
              ("2025-02-30", "date", None), ("12.34", "decimal(18,2)", Decimal("12.34")), ("12.345", "decimal(18,2)", None)]
    for text, kind, value in fields:
        dtype = spark.range(0).selectExpr(f"cast(null as {kind}) as c").schema["c"].dataType
        rows = spark.createDataFrame([(text,)], "t string").select(parse_text(F.col("t"), dtype)).collect()
        assert rows[0][0] == value, (text, kind)
