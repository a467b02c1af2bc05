"""Check each job's output against its SQL definition, where one exists."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pleamar.definitions import get_sql_definition
from pleamar.jobs import discover_jobs
from tests.comparison import assert_matches_definition

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_sql_definition(job)]


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir, empty_dir):
    """Run the selected comparisons concurrently, since serial execution leaves most cores idle."""
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (name, data): pool.submit(
            assert_matches_definition, JOBS[name], spark, data_dirs[data]
        )
        for name, data in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_definition(comparisons, name, data):
    comparisons[name, data].result()


@pytest.mark.parametrize("name", ["stalled_series"])
def test_job_matches_sql_definition_without_broadcast_joins(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr("pleamar.scratch.BROADCAST_ROWS", -1)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_matches_definition(JOBS[name], session, awkward_dir)


@pytest.mark.parametrize("name", ["panel_as_of", "publication_lag", "export_panel_csv"])
def test_job_matches_sql_definition_in_non_default_time_zone(spark, awkward_dir, name):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    assert_matches_definition(JOBS[name], session, awkward_dir)
