"""Each job that has reference SQL returns exactly the SQL's rows at sf0.01."""

from __future__ import annotations

import pytest

from tests.compare import diff, duck, duck_rows, spark_rows
from tidemark import jobs
from tidemark.plans.sql import oracle_queries

QUERIES = oracle_queries()


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_reference_sql(spark, sf001, con, name):
    s_cols, s_rows = spark_rows(getattr(jobs, name)(spark, sf001))
    d_cols, d_rows = duck_rows(con, QUERIES[name])
    assert s_cols == d_cols
    assert len(s_rows) == len(d_rows), diff(s_rows, d_rows)
    assert s_rows == d_rows, diff(s_rows, d_rows)
