"""Check that every job with a SQL definition returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import run_job_with_sql_parameters, assert_same_rows, run_sql
from vitalsheets.definitions import load_job_sql, has_definition
from vitalsheets.jobs import JOBS


@pytest.fixture(scope="module")
def results(request, spark, source):
    """Map each selected job to a future. Running jobs concurrently is faster on small data."""

    def run_job(job):
        df = run_job_with_sql_parameters(job, spark, source)
        return df.columns, df.collect()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    jobs = dict.fromkeys(item.callspec.params["job"] for item in selected_tests)
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {job: pool.submit(run_job, job) for job in jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "job", list(filter(has_definition, JOBS)), ids=lambda job: job.__name__
)
def test_job_matches_reference_sql(results, source, job):
    expected_columns, expected_rows = run_sql(source, load_job_sql(job))
    assert expected_rows, "an empty result would prove nothing"
    columns, rows = results[job].result()
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
