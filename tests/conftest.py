import os
import uuid
from pathlib import Path

import pytest

from learnlake.runtime.session import start_session
from learnlake.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.support")


def pytest_configure(config):
    config.pluginmanager.import_plugin("tests.support.workers")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create the SparkSession shared by all tests, with implicit cross joins disabled."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "5g",
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.crossJoin.enabled": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = start_session("learnlake tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the directory containing the generated datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def new_warehouse(spark, tmp_path_factory):
    """Return a factory that opens a warehouse with a unique namespace prefix, by default in an empty directory."""

    def open_warehouse(location=None) -> Warehouse:
        return Warehouse(
            spark,
            location or tmp_path_factory.mktemp("warehouse"),
            f"test_{uuid.uuid4().hex[:8]}_",
        )

    return open_warehouse


@pytest.fixture
def warehouse(new_warehouse) -> Warehouse:
    return new_warehouse()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)
