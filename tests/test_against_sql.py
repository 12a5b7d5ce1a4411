"""Check that every job with reference SQL matches it on both the edge-case and sample datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, get_reference_sql
from unstick.catalog import get_all_jobs

JOBS_WITH_SQL = {
    name: job for name, job in get_all_jobs().items() if get_reference_sql(job)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_dir, data_dir):
    """Start the selected comparisons concurrently, since each mostly waits, and yield their futures by test node ID."""
    input_dirs = {"odd_rows": odd_dir, "sample": data_dir / "sf0.001"}

    def compare_with_sql(name, tables):
        job = JOBS_WITH_SQL[name]
        input_dir = input_dirs[tables]
        assert_matches_sql(job(spark, input_dir), get_reference_sql(job), input_dir)

    selected_items = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        item.nodeid: pool.submit(compare_with_sql, **item.callspec.params)
        for item in selected_items
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["odd_rows", "sample"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(request, comparisons, name, tables):
    comparisons[request.node.nodeid].result()
