"""Check that each job with a reference SQL statement matches that statement's result in DuckDB."""

import pytest

from siteroll.cli import jobs
from siteroll.crosscheck import load_statement, list_statement_names
from tests.compare import assert_matches_sql

JOBS = jobs()
JOBS_WITH_SQL = sorted(JOBS.keys() & list_statement_names())


def test_most_jobs_have_reference_sql():
    assert len(JOBS_WITH_SQL) >= 50


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("data", ["messy_dir", "sample_dir"])
def test_job_matches_reference_sql(spark, request, data, name):
    data_dir = request.getfixturevalue(data)
    assert (
        assert_matches_sql(JOBS[name](spark, data_dir), load_statement(name), data_dir)
        > 0
    )
