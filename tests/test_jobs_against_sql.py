"""Test that every job expressible in SQL returns the same rows as its reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from scoreloom.identity import sql as identity_sql
from scoreloom.jobs import JOBS
from scoreloom.plans import sql as plans_sql
from scoreloom.privacy import sql as privacy_sql
from scoreloom.quality import sql as quality_sql
from scoreloom.reports import sql as reports_sql
from scoreloom.streaming import sql as streaming_sql
from tests.compare import assert_same_rows, collect_rows, run_sql

STATEMENTS = {
    constant.removesuffix("_SQL").lower(): statement
    for module in (
        plans_sql,
        reports_sql,
        quality_sql,
        identity_sql,
        privacy_sql,
        streaming_sql,
    )
    for constant, statement in vars(module).items()
    if constant.endswith("_SQL")
}
SORTED_REPORTS = {
    "school_performance",
    "race_performance",
    "gender_performance",
    "school_equity_gap",
}


@pytest.fixture(scope="module", params=STATEMENTS)
def job(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def results(spark, job, sample_dir, odd_dir, empty_dir):
    """Yield futures of the job's result rows, keyed by data directory.

    The runs are concurrent because, on tables this small, most time is spent waiting for Spark.
    """

    def run_job(data_dir: str) -> list[dict]:
        # Use separate sessions to avoid view name collisions between concurrent runs.
        session = spark.newSession() if job == "publish_reporting_views" else spark
        return collect_rows(JOBS[job](session, data_dir))

    with ThreadPoolExecutor() as pool:
        yield {
            path: pool.submit(run_job, path)
            for path in (sample_dir, odd_dir, empty_dir)
        }


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_job_matches_reference_sql(request, job, results, tables):
    data_dir = request.getfixturevalue(tables)
    expected = run_sql(data_dir, STATEMENTS[job])
    assert expected or tables == "empty_dir"
    assert_same_rows(
        results[data_dir].result(), expected, ordered=job in SORTED_REPORTS
    )
