"""Verify that every job with a reference SQL query returns exactly that query's result."""

import importlib
import importlib.util

import pytest

from tastetrail.jobs import all_jobs
from tests.compare import assert_matches_sql


def get_reference_sql(job):
    module_name = f"{job.__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), job.__name__.upper(), None
    )


JOBS_WITH_SQL = {
    name: job for name, job in all_jobs().items() if get_reference_sql(job)
}


@pytest.fixture(scope="module")
def results(run_jobs_of, store):
    return run_jobs_of(test_job_matches_its_sql, store)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_its_sql(results, store, name):
    assert_matches_sql(
        results[name].result(), get_reference_sql(JOBS_WITH_SQL[name]), store
    )


@pytest.mark.parametrize("name", ["ingest_ratings_csv", "exact_split"])
def test_core_jobs_match_reference_sql_on_sample_data(spark, data_root, name):
    store = str(data_root / "sf0.01")
    assert_matches_sql(
        JOBS_WITH_SQL[name](spark, store), get_reference_sql(JOBS_WITH_SQL[name]), store
    )
