"""Check that each job with a reference SQL statement returns the same result as that statement."""

import pytest

from selfsame.jobs import JOBS
from selfsame.sql import has_statement
from tests.support import assert_matches_sql


@pytest.mark.parametrize("name", [name for name in JOBS if has_statement(name)])
def test_job_matches_reference_sql(spark, source, scalable_plans, name):
    assert_matches_sql(JOBS[name](spark, source), source, name)
