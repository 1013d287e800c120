"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import chdir

import pytest
from pyspark import cloudpickle

import tests
from fitloom.session import build_session
from tests.odd_tables import write_edge_case_tables


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR on which models are judged",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        # The suite runs thousands of tiny jobs, which do not benefit from large memory pages or the optimising JIT.
        "spark.buffer.pageSize": "1m",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so use one with a large UTC offset.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    # Allow two attempts per task for the tests that inject a failure into the first.
    # Start Spark outside the repository, because executors must not depend on this package.
    # Executors cannot import the tests either, so pickle them by value.
    cloudpickle.register_pickle_by_value(tests)
    with chdir(tmp_path_factory.mktemp("executor")):
        session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def sample_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_dir():
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def data_dir(request):
    return sample_data_dir(request.config.getoption("--scale"))


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory):
    edge_case_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(small_dir, edge_case_dir)
    return str(edge_case_dir)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")
