"""Shared fixtures for the Spark session and test data."""

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tallyworks.session import session_builder
from tests.awkward_data import write_edge_case_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = (
        session_builder("tests").master("local[*]").config(map=settings).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark settings, and restore the originals on teardown."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a folder containing the smallest sample tables with edge-case rows added."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_data(folder)
    return str(folder)
