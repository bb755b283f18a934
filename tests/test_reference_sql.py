"""Every report with reference SQL gives the same rows as DuckDB running that SQL over the
raw tables, on a regular data set and on the small set with nulls and repeated keys."""

import os

import duckdb
import pytest

from ledgerframe.oracle import ORACLE_SQL
from ledgerframe.plans import jobs
from ledgerframe.sources.schemas import TABLE_ORDER

from compare import assert_same_rows


def duck(folder):
    con = duckdb.connect()
    for t in TABLE_ORDER:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, request, dataset, name):
    folder = request.getfixturevalue(dataset)
    df = getattr(jobs, name)(spark, folder)
    got = [r.asDict() for r in df.collect()]
    con = duck(folder)
    cur = con.execute(ORACLE_SQL[name])
    cols = [d[0] for d in cur.description]
    ref = [dict(zip(cols, row)) for row in cur.fetchall()]
    assert sorted(cols) == sorted(df.columns)
    assert_same_rows(got, ref, df.columns)
