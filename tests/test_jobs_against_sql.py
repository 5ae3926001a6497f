"""Tests that every job with an exact result matches its reference SQL on edge-case, realistic and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from grantgraph.cli import JOBS
from grantgraph.plans.sql import has_sql
from tests.compare import assert_matches_sql


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield result futures for all selected cases. Query planning dominates small jobs, so they run concurrently."""

    def run_job(name: str, data_dir: str):
        return JOBS[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir", "empty_dir"])
@pytest.mark.parametrize("name", [name for name in JOBS if has_sql(name)])
def test_job_matches_reference_sql(request, results, name, folder):
    assert_matches_sql(
        results[name, folder].result(), request.getfixturevalue(folder), name
    )


@pytest.mark.parametrize("folder", ["empty_dir"])
@pytest.mark.parametrize(
    "name", [name for name in JOBS if not has_sql(name) and name != "exports_to_tables"]
)
def test_job_without_sql_returns_no_rows_for_empty_input(results, name, folder):
    assert results[name, folder].result().num_rows == 0
