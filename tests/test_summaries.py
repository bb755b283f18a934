"""Sketches against exact figures, seasonal forecasts of made-up series, and slices of stored roll-ups."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F
from ledgerframe.plans import jobs

from builders import make


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_retention_is_close_to_exact(spark, request, scratch, data):
    folder = request.getfixturevalue(data)
    m = jobs.cleaned(spark, folder, "bank_transactions", "customers")
    active = defaultdict(set)
    for r in m.bank_transactions.where("status = 'Completed'").join(m.customers, "customer_id").select(
            "customer_id", "region", F.date_format("transaction_date", "yyyy-MM").alias("month")).distinct().collect():
        active[r.region, r.month].add(r.customer_id)
        active["All", r.month].add(r.customer_id)
    got = {(r.region, r.first_month, r.later_month): r for r in jobs.customer_retention(spark, folder, scratch).collect()}
    pairs = {(region, a, b) for region, a in active for other, b in active if region == other and a <= b}
    assert set(got) == pairs
    for region, a, b in pairs:
        x, y, r = active[region, a], active[region, b], got[region, a, b]
        assert abs(r.active_either - len(x | y)) <= 0.05 * len(x | y) and abs(r.active_both - len(x & y)) <= 0.05 * len(x | y)
        assert r.active_both <= r.active_either and (a != b or r.active_both == r.active_either)


def deposits(spark, amounts):
    """Made-up deposits of one customer on the first of each month, from (year, month) to amount."""
    return make(spark, "bank_transactions", [dict(transaction_date=dt.date(y, m, 1), amount=Decimal(a)) for (y, m), a in amounts.items()])
