"""Each job against its DuckDB statement, on a landing zone with nulls and repeats.

The DuckDB statements live beside the plans (``staffhouse/plans/sql``) and
restate every load rule independently in SQL.  Results are compared as
multisets; the ordering of sorted reports is tested separately.
"""

from __future__ import annotations

import duckdb
import pytest

from staffhouse import jobs
from staffhouse.plans.sql import oracle_queries

from .conftest import multiset

LANDING = ("deliveries", "company", "employee", "performance", "absences")
ORACLES = oracle_queries()


@pytest.fixture(scope="module")
def odd_dir(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def duck(odd_dir):
    con = duckdb.connect()
    for name in LANDING:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{odd_dir}/{name}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_its_sql(spark, odd_dir, duck, name):
    job = getattr(jobs, name)
    got = job(spark, odd_dir)
    expected = duck.execute(ORACLES[name]).fetchall()
    assert multiset(got.collect()) == multiset(expected)
