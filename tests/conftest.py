import os
from pathlib import Path

import pytest

from ordermill.session import build_session
from ordermill.sources.warehouse import Warehouse
from tests.awkward_tables import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.driver.memory": "8g",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry a failed task once, to mimic task retries on a cluster.
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample warehouses."""
    if "TEST_DATA_DIR" not in os.environ:
        message = "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        pytest.fail(message, pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def locations(data_dir, tmp_path_factory):
    """Return the paths of three shared warehouses, which tests must treat as read-only."""
    return {
        "sample": str(data_dir / "sf0.01"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(params=["sample", "awkward"])
def location(request, locations):
    """Parametrize a test over the paths of the non-empty warehouses."""
    return locations[request.param]


@pytest.fixture
def warehouse_with(spark, tmp_path_factory):
    """Return a factory that builds a writable warehouse from a mapping of tables to rows."""
    return lambda tables: Warehouse(
        spark, write_tables(tmp_path_factory.mktemp("tables"), tables)
    )


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings until the end of the test."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE coalescing so that small shuffles span multiple partitions, like large ones."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
