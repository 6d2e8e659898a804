"""Shared Spark session and export fixtures."""

import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from deedbook.session import TASK_ROWS_SETTING, build_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.exports import Export, write_export

STARTUP_FUTURE_KEY = pytest.StashKey[Future]()

# Test jobs process only a few rows, so startup overhead dominates their run time.
FAST_STARTUP_CONF = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.buffer.pageSize": "1m",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.sql.shuffle.partitions": "4",
    "spark.default.parallelism": "4",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        FAST_STARTUP_CONF
        | {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))},
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained(spark):
    """Return a session that forces large-scale code paths on small data, in a time zone with daylight saving."""
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "12")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    return session


@pytest.fixture(scope="session")
def sample(spark, tmp_path_factory):
    export = Export(
        spark,
        Path(os.environ["TEST_DATA_DIR"]) / "sf0.001",
        tmp_path_factory.mktemp("from-sample"),
    )
    yield export
    export.close()


@pytest.fixture(scope="session")
def awkward(strained, tmp_path_factory):
    folder = write_export(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )
    duplicated_keys = [
        ["username"],
        ["document_number"],
        ["legal_entity_id", "counterparty_id"],
    ]
    export = Export(
        strained, folder, tmp_path_factory.mktemp("from-awkward"), duplicated_keys
    )
    yield export
    export.close()


@pytest.fixture(scope="module", params=["sample", "awkward"])
def export(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session", autouse=True)
def head_start(request, tmp_path_factory):
    """Start the selected tests' Spark jobs in the background, since a single small job leaves most cores idle.

    This covers every test marked ``scenario`` and the ``JOBS`` of each module whose tests use the ``export`` fixture.
    """
    executor = ThreadPoolExecutor(3)
    for item in request.session.items:
        params = dict(item.callspec.params) if hasattr(item, "callspec") else {}
        if item.get_closest_marker("scenario"):
            params["tmp_path"] = tmp_path_factory.mktemp("scenario")
            arg_names = inspect.signature(item.function).parameters
            args = [
                params[name] if name in params else request.getfixturevalue(name)
                for name in arg_names
            ]
            item.stash[STARTUP_FUTURE_KEY] = executor.submit(item.function, *args)
        elif "export" in params:
            request.getfixturevalue(params["export"]).start(
                *[params["job"]] if "job" in params else item.module.JOBS
            )
    yield
    executor.shutdown(cancel_futures=True)


def pytest_configure(config):
    config.addinivalue_line(
        "markers",
        "scenario: needs only session fixtures and tmp_path, and may run beside others",
    )


def pytest_collection_modifyitems(items):
    """Move tests that only wait for background jobs to the end of the run."""
    items.sort(
        key=lambda item: (
            bool(item.get_closest_marker("scenario")),
            hasattr(item.module, "JOBS"),
        )
    )


def pytest_pyfunc_call(pyfuncitem):
    """Report the result of a scenario's background run instead of running the test again."""
    if STARTUP_FUTURE_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[STARTUP_FUTURE_KEY].result()
    return True
