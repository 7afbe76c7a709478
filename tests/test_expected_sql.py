"""Each job with a DuckDB statement of its result matches that statement on the input tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from autovalue.plans import catalog, listings, market, scoring, streams, training
from autovalue.plans.oracle import oracle_queries
from tests.conftest import assert_same_rows

BY_QUERY = oracle_queries()
JOBS = {}
for module in (listings, training, scoring, streams, catalog, market):
    for name in BY_QUERY:
        if hasattr(module, name) and name not in JOBS:
            JOBS[name] = getattr(module, name)

TABLES = ("car_listings", "vendor_listings", "price_requests", "model_catalog")


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t)}.parquet')")
    yield con
    con.close()


def test_every_statement_has_a_job():
    assert set(BY_QUERY) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_job_matches_sql(spark, tables_dir, duck, name):
    expected = duck.execute(BY_QUERY[name]).fetchall()
    df = JOBS[name](spark, tables_dir)
    assert_same_rows(df.collect(), expected)
