"""Check that jobs exactly match their reference SQL on sample data, and on edge-case data with cluster settings."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from forecourt.jobs import all_jobs
from forecourt.plain_sql import statements
from tests.support import (
    as_on_a_cluster,
    assert_tables_equal,
    run_duckdb_query,
    settings,
)

JOBS_WITH_SQL = [name for name in all_jobs() if name in statements()]


@contextmanager
def started(request, spark, data_dir) -> Iterator[dict[str, Future]]:
    """Run a test class's selected jobs concurrently, since a single small job leaves most cores idle."""
    job_names = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(4)
    try:
        yield {
            name: pool.submit(
                lambda job: job(spark, data_dir).toArrow(), all_jobs()[name]
            )
            for name in job_names
        }
    finally:
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="class")
def sample_results(request, spark, sample_dir):
    with started(request, spark, sample_dir) as results:
        yield results


@pytest.fixture(scope="class")
def tangled_results(request, spark, tangled_dir):
    # The edge-case timestamps cover both daylight saving transitions in this time zone.
    timezone_override = settings(
        spark, {"spark.sql.session.timeZone": "America/New_York"}
    )
    with as_on_a_cluster(spark), timezone_override, started(
        request, spark, tangled_dir
    ) as results:
        yield results


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
class TestOnSampleTables:
    def test_job_matches_reference_sql(self, job, sample_results, sample_dir):
        assert_tables_equal(
            sample_results[job].result(),
            run_duckdb_query(sample_dir, statements()[job]),
        )


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
class TestOnTangledTables:
    def test_job_matches_reference_sql(self, job, tangled_results, tangled_dir):
        assert_tables_equal(
            tangled_results[job].result(),
            run_duckdb_query(tangled_dir, statements()[job]),
        )
