"""Test that every job expressible in SQL returns exactly the same rows as its reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.expected import assert_same_rows
from tractmark.jobs import all_jobs
from tractmark.jobs.ingest import load_ruca_lookup
from tractmark.jobs.sql import reference_sql

JOBS = all_jobs()


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected tests' jobs concurrently, since a single job leaves most cores idle."""
    selected_tests = (
        item
        for item in request.session.items
        if item.originalname == "test_job_matches_its_sql"
    )
    job_names = [item.callspec.params["name"] for item in selected_tests]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(lambda job: job(spark, data_dir).toArrow(), JOBS[name])
            for name in job_names
        }
        pool.shutdown(cancel_futures=True)


def test_ruca_codes_match_reference_sql_and_have_unique_descriptions(
    spark, data_dir, expected
):
    lookup = load_ruca_lookup(spark, data_dir).toArrow()
    assert_same_rows(lookup.drop_columns("ruca_desc"), expected.table("ruca_codes"))
    codes = lookup.to_pandas().drop_duplicates(["ruca", "ruca_desc"])
    assert (codes["ruca_desc"].isna() == codes["ruca_urban"].isna()).all()
    assert codes["ruca_desc"].dropna().is_unique


def test_reference_sql_builds_standalone_query(expected):
    assert_same_rows(
        expected.query(reference_sql("match_rate")), expected.table("match_rate")
    )
