"""Tests that every job in the catalog returns no rows for empty input tables.

A single small job cannot saturate the cores, so a fixture runs all selected jobs concurrently and
each test asserts on the result of its own job.
"""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from lateline.plans.catalog import JOBS


def run_selected_job_checks(request, check) -> dict[str, Future]:
    selected_tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    job_names = [test.callspec.params["name"] for test in selected_tests]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(check, name) for name in job_names}


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_dir):
    return run_selected_job_checks(
        request, lambda name: JOBS[name](spark, empty_dir).collect()
    )


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_returns_no_rows_for_empty_tables(on_empty_tables, name):
    assert on_empty_tables[name].result() == []
