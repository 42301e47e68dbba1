"""Every job with a fixed answer agrees with its DuckDB reference SQL, on the
smallest tables and on the copy with NULLs, repeated rows and repeated keys."""

import os

import pytest

from compare import diff, duckdb_rows
from leadflow import jobs
from leadflow.plans.reference_sql import available, reference_sql


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, data_root, scale, name):
    folder = os.path.join(data_root, scale)
    expected = duckdb_rows(reference_sql(name), folder)
    got = getattr(jobs, name)(spark, folder).collect()
    assert diff(got, expected) == ""
