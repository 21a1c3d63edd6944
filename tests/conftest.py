"""Fixtures for a shared Spark session and the sample datasets under TEST_DATA_DIR."""

import os

import pytest

from firmbook import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # The tests run many tiny jobs, too short to benefit from the C2 JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_dir():
    return _sample_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def medium_dir():
    return _sample_dir("sf0.1")
