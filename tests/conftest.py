import os
from pathlib import Path

import pytest

from tests import odd_rows
from tidemill.folders import scratch_scope
from tidemill.plans.broadcasts import LIMIT_SETTING
from tidemill.session import build_session, session_settings


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default="sf0.01",
        help="the folder in TEST_DATA_DIR that holds the sample tables",
    )


@pytest.fixture(scope="session")
def session(tmp_path_factory):
    """Create the shared Spark session, deliberately in a non-UTC time zone with a DST transition in March."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
        "spark.buffer.pageSize": "2m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    spark = build_session("tidemill-tests", settings)
    yield spark
    spark.stop()


@pytest.fixture
def spark(session):
    with scratch_scope():
        yield session
    assert not session.streams.active, "a stream was left running"


@pytest.fixture
def without_broadcasts(spark):
    """Disable broadcast joins by treating every table as too large to broadcast."""
    with session_settings(
        spark, {LIMIT_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small shuffles stay partitioned like large ones."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def sample_tables(request) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--scale"))


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return odd_rows.write_tables(
        tmp_path_factory.mktemp("odd"), **odd_rows.build_all_tables()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return odd_rows.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd", "empty"])
def tables(request) -> str:
    """Return a directory containing all tables, with sample data, handwritten edge cases, or no rows."""
    return request.getfixturevalue(f"{request.param}_tables")
