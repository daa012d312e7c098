"""Every job with a SQL statement of its result returns exactly those rows."""

import os

import pytest

from fleetlake.plans import jobs
from fleetlake.plans.expected_sql import EXPECTED_SQL
from tests.compare import assert_same, duckdb_result
from tests.conftest import data_dir

SCALES = [s for s in ("sf0.01", "odd") if os.path.isdir(os.path.join(data_dir(), s))]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_job_matches_sql(spark, name, scale):
    folder = os.path.join(data_dir(), scale)
    expected = duckdb_result(folder, EXPECTED_SQL[name])
    assert_same(getattr(jobs, name)(spark, folder), expected)
