"""Each job with reference SQL returns what the SQL returns, over the sf0.01 tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from gridcast import jobs
from gridcast.plans.sql import oracle_queries
from gridcast.streaming import jobs as stream_jobs
from tests.frames import assert_same_rows

TABLES = [
    "city_registry", "northern_load", "western_demand", "weather_observed",
    "weather_forecast", "stored_forecasts",
]
SQL = oracle_queries()


def job(name):
    return getattr(jobs, name, None) or getattr(stream_jobs, name)


@pytest.fixture(scope="module")
def duck(sf01):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf01, t)}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(name, spark, sf01, duck):
    expected = duck.execute(SQL[name]).df()
    actual = job(name)(spark, sf01).toPandas()
    assert len(expected) > 0, "reference result is empty"
    assert_same_rows(actual, expected, name)
