"""Each job equals its reference statement (DuckDB, no grid, plain windows) on the sf0.01 tables."""

import pytest

from compare import diff_rows, duck_connection, duck_rows, spark_rows
from wakeline.plans import jobs
from wakeline.plans.reference_sql import REFERENCE_SQL


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def con(base):
    return duck_connection(base)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, base, con, name):
    got = spark_rows(getattr(jobs, name)(spark, base))
    want = duck_rows(con, REFERENCE_SQL[name])
    problem = diff_rows(got, want)
    assert problem is None, f"{name}: {problem}"
