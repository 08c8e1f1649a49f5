"""Every batch job with reference SQL returns the same rows as DuckDB on that SQL."""

from __future__ import annotations

import os

import pytest

from tests.frames import assert_same_rows, duck, duck_rows, spark_rows
from zonestream.plans import batch, reports, sensors
from zonestream.plans.reference_sql import names, reference_sql

BATCH_JOBS = {n: next((getattr(plans, n) for plans in (batch, reports, sensors) if hasattr(plans, n)), None) for n in names()}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    return path


@pytest.mark.parametrize("job", [n for n, run in BATCH_JOBS.items() if run])
def test_job_matches_reference_sql(spark, folder, job):
    expected = duck_rows(duck(folder), reference_sql(job))
    got = spark_rows(BATCH_JOBS[job](spark, folder))
    assert_same_rows(got, expected)
