"""End-to-end tests for the built-in jobs on sample, edge case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from skyledger.jobs import sql
from skyledger.jobs.catalog import discover_jobs
from tests.awkward_tables import generate_edge_case_rows, write_tables

JOBS = discover_jobs()


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def folder(request, sample_data, tmp_path_factory):
    if request.param == "sample":
        return sample_data / "sf0.001"
    return write_tables(
        tmp_path_factory.mktemp(request.param),
        generate_edge_case_rows() if request.param == "awkward" else {},
    )


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Yield a future per selected job. Jobs run concurrently because one job on so few rows leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        job: pool.submit(
            lambda job_fn: job_fn(spark.newSession(), str(folder)).toArrow(), JOBS[job]
        )
        for job in dict.fromkeys(case["job"] for case in cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", sorted(set(JOBS) - set(sql.list_sql_jobs())))
def test_non_sql_job_output_is_empty_iff_input_is_empty(results, folder, job):
    assert (results[job].result().num_rows == 0) == folder.name.startswith("empty")


def test_every_sql_statement_has_a_registered_job():
    assert set(sql.list_sql_jobs()) <= set(JOBS)
