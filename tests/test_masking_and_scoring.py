import numpy as np
from ledgerframe.plans import jobs
from ledgerframe.sources.mart import read_mart
from ledgerframe.sources.store import VersionedStore


def test_masked_mart_keeps_links_and_hides_ids(spark, odd, scratch):
    counts = {r.table_name: r for r in jobs.mask_mart(spark, odd, f"{scratch}/a", secret="for this test").collect()}
    again = jobs.mask_mart(spark, odd, f"{scratch}/b", secret="for this test")
    other = jobs.mask_mart(spark, odd, f"{scratch}/c", secret="another one")
    raw = read_mart(spark, odd)
    known = {r[0] for r in raw.customers.select("customer_id").collect()}
    for name, df in raw.items():
        ids = [r[0] for r in df.select("customer_id").collect()] if "customer_id" in df.columns else None
        want = (len(ids), len(set(ids) - {None}), sum(i not in known for i in ids)) if ids is not None else (df.count(), 0, 0)
        assert tuple(counts[name])[1:] == want
    read = lambda root: {r[0] for r in VersionedStore(spark, f"{scratch}/{root}").read("customers").select("customer_id").collect()}
    assert read("a") == read("b") and not read("a") & (read("c") | known)
    assert VersionedStore(spark, f"{scratch}/a").read("customers").where("first_name is not null or last_name is not null").count() == 0
    assert again.count() == other.count() == 7
