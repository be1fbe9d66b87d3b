import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from tastemill.operators.blockwise import TILE_SETTING
from tastemill.operators.joins import BROADCAST_SETTING
from tastemill.session import build_session
from tests import awkward
from tests.support import JobResult, InputTables, write_tables

# Jobs must not depend on the session time zone, so run the tests in one that is far from UTC.
_TIME_ZONE = "Asia/Kathmandu"

# Thousands of small stages need a large code cache. Retain only enough job and stage history for one search.
_SETTINGS = {
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms4g",
    "spark.ui.retainedJobs": "500",
    "spark.ui.retainedStages": "500",
    "spark.sql.ui.retainedExecutions": "20",
}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01,awkward",
        help="Sets of input tables to check the jobs on: folders of TEST_DATA_DIR, 'awkward' or 'empty'.",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        marker = metafunc.definition.get_closest_marker("on_tables")
        names = (
            marker.args if marker else metafunc.config.getoption("tables").split(",")
        )
        metafunc.parametrize("tables", names, indirect=True)


@pytest.fixture(scope="session")
def spark():
    session = build_session(local_cores=4, settings=_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    session.conf.set("spark.sql.session.timeZone", _TIME_ZONE)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table_sets(tmp_path_factory):
    @cache
    def get_table_set(name):
        if name in ("awkward", "empty"):
            return write_tables(
                tmp_path_factory.mktemp(name),
                **(awkward.tables() if name == "awkward" else {})
            )
        return InputTables(os.path.join(os.environ["TEST_DATA_DIR"], name))

    return get_table_set


@pytest.fixture
def tables(request, table_sets):
    return table_sets(request.param)


@pytest.fixture(scope="session")
def started_jobs(request, spark, table_sets, tmp_path_factory):
    """Run the jobs for all selected tests concurrently, since each is mostly idle on small tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", _TIME_ZONE)
    pool, futures = ThreadPoolExecutor(5), {}
    for test in request.session.items:
        if "outcome" in test.fixturenames:
            params = test.callspec.params
            job_args = (
                params["job"],
                session,
                table_sets(params["tables"]).folder,
                str(tmp_path_factory.mktemp("out")),
            )
            futures[test.nodeid] = pool.submit(JobResult, *job_args)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(request, started_jobs, job, tables):
    """Return the result and written output of running `job` on `tables`."""
    return started_jobs[request.node.nodeid].result()


@pytest.fixture
def at_scale(spark):
    """Lower the broadcast and tile limits so that small tables exercise the large-table code paths."""
    spark.conf.set(BROADCAST_SETTING, "600")
    spark.conf.set(TILE_SETTING, "25")
    yield
    spark.conf.unset(BROADCAST_SETTING)
    spark.conf.unset(TILE_SETTING)
