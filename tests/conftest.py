"""Shared fixtures for the Spark session, its configuration and the test data directory."""

import os
from collections.abc import Callable, Iterator

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from hearthline.runtime.limits import BROADCAST_BYTES, GROUP_ROWS
from hearthline.runtime.session import build_session

settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    return build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "3g",
            "spark.log.level": "OFF",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder whose subfolder sf0.01 holds the landed tables",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session settings for the duration of one test."""
    original_values = {}

    def set_conf(setting: str, value: object) -> None:
        original_values.setdefault(setting, spark.conf.get(setting, None))
        spark.conf.set(setting, str(value))

    yield set_conf
    for setting, value in original_values.items():
        if value is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, value)


@pytest.fixture
def as_if_huge(configure: Callable[[str, object], None]) -> None:
    """Lower the size thresholds so that small inputs exercise the large-table code paths."""
    configure(GROUP_ROWS.setting, 20)
    configure(BROADCAST_BYTES.setting, 0)
