"""Shared Spark session and dataset fixtures."""

import os

import pytest

from tallyfit.operators.lookup import BROADCAST_LIMIT_KEY
from tallyfit.session import get_session
from tallyfit.sources.batches import BUCKET_BYTES_SETTING
from tests import odd_tables
from tests.support import Tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    # Retry failed tasks once, to mimic task retries on a cluster.
    session = get_session(
        "local[*,2]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # The same jobs run on several datasets, so a larger codegen cache avoids recompilation.
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(folder / "shared"),
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample():
    """Return the smallest sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample data sets, such as sf0.001.",
            pytrace=False,
        )
    return Tables(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """Return small edge-case tables with nulls, duplicates, ties and malformed records."""
    return Tables(odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.ROWS))


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Return empty tables."""
    return Tables(odd_tables.write(tmp_path_factory.mktemp("empty"), {}))


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help="run the job tests on these data sets or folders instead",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        datasets = metafunc.config.getoption("--tables", None) or [
            "sample",
            "odd",
            "empty",
        ]
        metafunc.parametrize("tables", datasets, indirect=True)


@pytest.fixture
def tables(request):
    """Return each dataset in turn. The ``odd`` dataset also exercises the large-input code paths."""
    if request.param == "odd":
        request.getfixturevalue("as_if_large")
    return (
        Tables(request.param)
        if os.sep in request.param
        else request.getfixturevalue(request.param)
    )


@pytest.fixture
def change_settings(spark):
    """Yield a function that overrides the session config for the duration of the test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(change_settings):
    """Force small inputs through the large-input code paths: many partitions and batches, and few broadcasts."""
    change_settings(
        {
            BROADCAST_LIMIT_KEY: "400",
            BUCKET_BYTES_SETTING: "8000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
