"""Shared fixtures for the Spark session and the test data stores."""

import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from pathlib import Path

import pytest

from tastetrail.jobs import all_jobs
from tastetrail.session import build_session, session_setting
from tastetrail.workspace import materialize
from tests.brute_force import BruteForceReference
from tests.made_up_store import make_synthetic_tables, write_store


def pytest_addoption(parser):
    parser.addoption(
        "--store",
        help="check the jobs on this folder of TEST_DATA_DIR instead of on the made-up store",
    )


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "8g",
        # Test inputs are too small to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the time zone, so use one with daylight saving time.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("tastetrail-tests", "local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: [
            stack.enter_context(session_setting(spark, *pair))
            for pair in settings.items()
        ]


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def made_up_store(tmp_path_factory):
    return write_store(tmp_path_factory.mktemp("store"), make_synthetic_tables())


@pytest.fixture(scope="session")
def store(request, made_up_store):
    name = request.config.getoption("--store", None)
    return str(request.getfixturevalue("data_root") / name) if name else made_up_store


@pytest.fixture(scope="session")
def truth(store):
    return BruteForceReference(store)


@pytest.fixture(scope="session")
def run_jobs_of(request, spark):
    """Run the jobs for a parametrized test's selected cases, concurrently to save time, and return their futures."""

    def run_jobs(test_func, store):
        names = [
            item.callspec.params["name"]
            for item in request.session.items
            if item.function is test_func
        ]
        with ThreadPoolExecutor(4) as pool:
            return {
                name: pool.submit(
                    lambda job: materialize(job(spark, store)), all_jobs()[name]
                )
                for name in names
            }

    return run_jobs
