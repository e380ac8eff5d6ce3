"""Each job against its SQL statement run by DuckDB over the same tables."""

import os

import pytest

from helpers import assert_same_rows
from staylake import jobs
from staylake.plans import sql

SCALES = [s for s in ["sf0.001", "odd"] if os.path.isdir(os.path.join(os.environ["TEST_DATA_DIR"], s))]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sql.available())
def test_job_matches_sql(spark, name, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(getattr(jobs, name)(spark, root), root, sql.statement(name))
