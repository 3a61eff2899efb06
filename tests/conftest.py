"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from featureloom import FeatureRegistry, build_session
from featureloom.operators import ordering
from featureloom.sources.tables import create_small_dataframe
from tests.odd_tables import write_edge_case_tables

pytest.register_assert_rewrite("tests.comparing")

SPARK_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    # Tasks on tiny inputs finish too quickly to benefit from the optimising JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    warehouse = str(tmp_path_factory.mktemp("warehouse"))
    session = build_session(
        "local[*]", SPARK_SETTINGS | {"spark.sql.warehouse.dir": warehouse}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def table(spark: SparkSession) -> Callable[[str, list], DataFrame]:
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: create_small_dataframe(spark, rows, schema)


@pytest.fixture
def registry(spark: SparkSession, tmp_path) -> FeatureRegistry:
    return FeatureRegistry(spark, str(tmp_path / "registry"))


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(setting, monkeypatch: pytest.MonkeyPatch) -> None:
    """Force large-table code paths on small inputs by disabling auto-broadcast joins and allowing tiny blocks."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(ordering, "MIN_BLOCK_ROWS", 1)
    monkeypatch.setattr(ordering, "MIN_BLOCK_TO_REACH", 0)


@pytest.fixture(params=[1, 24], ids=["whole", "in blocks"])
def n_blocks(request: pytest.FixtureRequest, as_if_large, setting) -> int:
    """Run a test once with unsplit groups and once with groups split across several blocks."""
    setting("spark.sql.shuffle.partitions", str(request.param))
    return request.param
