"""Compare each job with its reference SQL, if any, run in DuckDB on the sample and edge-case shop datasets."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.support import assert_matches_sql
from tillmark.cli import discover_jobs

JOBS = discover_jobs()
CHECKS = {
    name: sql
    for name, job in JOBS.items()
    if find_spec(f"{job.__module__}_sql")
    and (sql := getattr(import_module(f"{job.__module__}_sql"), name.upper(), ""))
}


@pytest.fixture(scope="module", params=["shop_dir", "sample_dir"])
def comparisons(request, spark):
    """Run the selected comparisons for one dataset concurrently, because small jobs leave most cores idle."""
    data_dir = request.getfixturevalue(request.param)

    def compare_with_sql(name):
        assert_matches_sql(JOBS[name](spark, data_dir), CHECKS[name], data_dir)

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        job_names = [
            case["name"] for case in cases if case["comparisons"] == request.param
        ]
        yield {name: pool.submit(compare_with_sql, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


def test_all_sql_checks_are_discovered():
    assert len(CHECKS) == 58


@pytest.mark.parametrize("name", CHECKS)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
