"""Jobs over large tables move only the rows that they have to."""

import datetime as dt

from ledgerframe.operators import segmentation
from ledgerframe.plans import jobs


def test_segment_reports_clean_customers_once(spark, sf0001, scratch, monkeypatch):
    read, clean = [], jobs.cleaning.clean_tables
    monkeypatch.setattr(jobs.cleaning, "clean_tables", lambda mart: read.append(mart) or clean(mart))
    fit = segmentation.fit_kmeans
    monkeypatch.setattr(segmentation, "fit_kmeans", lambda points, k, restarts, seed: fit(points, k, 2, seed))
    profiles = jobs.cluster_profiles(spark, sf0001, scratch).orderBy("cluster").collect()
    assert len(read) == 1 and len(profiles) == 4
    assert [r.avg_credit_score for r in profiles] == sorted(r.avg_credit_score for r in profiles)
