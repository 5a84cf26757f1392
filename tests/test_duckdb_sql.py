"""Every job that has a DuckDB SQL statement of its result returns the same rows."""

import pytest

from tablemart.plans import jobs
from tablemart.plans.oracles import oracle_queries
from tests.oracle_compare import compare

ORACLES = oracle_queries()


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_duckdb_sql_small(spark, small_dir, name):
    ok, msg = compare(getattr(jobs, name)(spark, small_dir), small_dir, ORACLES[name])
    assert ok, msg


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_duckdb_sql_odd(spark, odd_dir, name):
    ok, msg = compare(getattr(jobs, name)(spark, odd_dir), odd_dir, ORACLES[name])
    assert ok, msg
