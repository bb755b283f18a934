import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from ledgerframe.operators import segmentation
from ledgerframe.plans import jobs


def test_standardized_features_have_zero_mean_unit_variance(spark, sf0001):
    z = segmentation.standardize(jobs.cleaned(spark, sf0001, "customers").customers).toPandas()
    for col in segmentation.Z_NAMES:
        assert abs(z[col].mean()) < 1e-9 and abs(z[col].var(ddof=0) - 1) < 1e-9


def _brute_silhouette(x, lab):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    s = []
    for i in range(len(x)):
        own = lab == lab[i]
        if own.sum() <= 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == k].mean() for k in set(lab) if k != lab[i])
        s.append((b - a) / max(a, b))
    return float(np.mean(s))


def test_silhouette_is_exact_against_brute_force(spark):
    rng = np.random.default_rng(7)
    pts = np.vstack([rng.normal(0, 1, (40, 5)), rng.normal(4, 1, (35, 5)), rng.normal(-4, 1, (1, 5))])
    lab = np.array([0] * 40 + [1] * 35 + [2])
    rows = [(f"P{i}", int(lab[i]), *map(float, pts[i])) for i in range(len(pts))]
    df = spark.createDataFrame(rows, ["customer_id", "cluster"] + segmentation.Z_NAMES)
    for size in (1, 16):  # blocks of one point leave others empty
        got = segmentation.silhouette(df, block_size=size).first()
        assert got.n_points == len(pts)
        assert abs(got.silhouette - _brute_silhouette(pts, lab)) < 1e-9


def test_silhouette_shuffles_no_copies_of_points(spark):
    df = spark.createDataFrame([(f"P{i}", i % 2, *[float(i)] * 5) for i in range(6)], ["customer_id", "cluster"] + segmentation.Z_NAMES)
    plan = segmentation.silhouette(df, block_size=2)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "explode" not in plan


def test_a_feature_that_all_customers_share_does_not_stop_clustering(spark, sf0001):
    customers = jobs.cleaned(spark, sf0001, "customers").customers.withColumn("risk_tier", F.lit(3).cast("smallint"))
    got = segmentation.segment_customers(customers, restarts=2)
    assert got.count() == segmentation.standardize(customers).count() and got.select("cluster").distinct().count() == 4


def test_kmeans_finds_planted_clusters_at_a_fixed_point(spark):
    rng = np.random.default_rng(3)
    centres = np.array([[5, 0, 0, 0, 0], [-5, 0, 0, 0, 0], [0, 5, 0, 0, 0], [0, -5, 0, 0, 0]], dtype=float)
    pts = np.vstack([c + rng.normal(0, 0.3, (30, 5)) for c in centres])
    rows = [(f"P{i}", *map(float, p)) for i, p in enumerate(pts)]
    df = spark.createDataFrame(rows, ["customer_id"] + segmentation.Z_NAMES)
    fit = segmentation.fit_kmeans(df, 4, restarts=3)
    lab = np.array([r.cluster for r in segmentation.assign(df, fit.centres).orderBy(
        F.expr("int(substring(customer_id, 2))")).collect()])
    for g in range(4):
        assert len(set(lab[g * 30:(g + 1) * 30])) == 1
    assert len(set(lab)) == 4
    means = np.array([pts[lab == k].mean(axis=0) for k in range(4)])
    d = ((pts[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(pts)), lab]
    assert np.all(own <= d.min(axis=1) + 1e-6)


def test_joint_lloyd_steps_end_where_plain_ones_do(spark):
    pts = np.random.default_rng(5).normal(0, 1, (3000, 5))
    df = spark.createDataFrame([(f"P{i}", *map(float, p)) for i, p in enumerate(pts)], ["customer_id"] + segmentation.Z_NAMES)
    starts = [pts[:3], pts[10:15]]
    for reach in (0.02, 0.5):
        for start, fit in zip(starts, segmentation.lloyd_fixed_points(df, starts, reach)):
            centres, before = start, None
            while before is None or not np.array_equal(centres, before):
                squares = ((pts[:, None] - centres) ** 2).sum(axis=2)
                before, centres = centres, np.array([pts[squares.argmin(axis=1) == k].mean(axis=0) for k in range(len(start))])
            assert np.allclose(fit.centres, centres, atol=1e-9) and abs(fit.cost - squares.min(axis=1).sum()) < 1e-6


def test_restarts_share_their_spark_jobs(spark):
    df = spark.createDataFrame([(f"P{i}", *map(float, p)) for i, p in enumerate(np.random.default_rng(6).normal(0, 1, (200, 5)))],
                               ["customer_id"] + segmentation.Z_NAMES)
    spark.sparkContext.setJobGroup("sweep", "k-means")
    try:
        got = segmentation.kmeans_sweep(df, ks=range(2, 5), restarts=10).collect()
        jobs_run = len(spark.sparkContext.statusTracker().getJobIdsForGroup("sweep"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert [r.k for r in got] == [2, 3, 4] and got[0].inertia > got[1].inertia > got[2].inertia
    assert jobs_run < 200


def test_income_histogram_matches_a_direct_computation(spark, odd):
    from decimal import Decimal as D
    from ledgerframe.operators import analytics
    c = jobs.cleaned(spark, odd, "customers").customers
    got = {(r.customer_segment, r.bin): r for r in analytics.income_histogram(c).collect()}
    pdf = c.where("annual_income is not null").select("customer_segment", "annual_income").toPandas()
    allv = sorted(pdf["annual_income"])
    n = len(allv)
    med = (allv[(n - 1) // 2] + allv[n // 2]) / 2
    for seg, g in pdf.groupby("customer_segment"):
        v = sorted(g["annual_income"])
        pos = D("0.97") * (len(v) - 1)
        lo = int(pos)
        hi = min(lo + 1, len(v) - 1)
        cap = v[lo] + (v[hi] - v[lo]) * (pos - lo)
        mn = v[0]
        counts = [0] * 40
        for x in v:
            x = min(x, cap)
            b = 1 if cap <= mn else min(int((x - mn) * 40 / (cap - mn)) + 1, 40)
            counts[b - 1] += 1
        for b in range(1, 41):
            r = got[(seg, b)]
            assert r.customer_count == counts[b - 1], (seg, b)
            assert abs(r.overall_median_income - float(med)) < 1e-6
