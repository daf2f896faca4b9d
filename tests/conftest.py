"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from nextbuy.session import build_session
from nextbuy.sources.scratch import CHECKPOINT_SETTING
from nextbuy.sources.shop import Shop
from tests.builders import write_tables
from tests.odd_shop import generate_edge_case_tables

TEST_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "2",
    "spark.ui.showConsoleProgress": "false",
    # Use a time zone with daylight saving to expose unintended time zone dependencies.
    "spark.sql.session.timeZone": "America/Los_Angeles",
    # On a few hundred rows, whole-stage codegen takes longer than running the query.
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
    "spark.driver.memory": "6g",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    checkpoint_conf = {CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("checkpoints"))}
    session = build_session("local[8]", TEST_SPARK_CONF | checkpoint_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure: Callable) -> None:
    """Disable AQE coalescing so that small shuffles span multiple partitions, as they do at scale."""
    configure(
        {
            "spark.sql.shuffle.partitions": "6",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample datasets `sf0.001`, `sf0.01` and `sf0.1`."""
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(data_dir)


@pytest.fixture(scope="session")
def odd_shop(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Shop:
    return Shop(
        spark,
        write_tables(
            tmp_path_factory.mktemp("odd_shop"), **generate_edge_case_tables()
        ),
    )


@pytest.fixture
def make_shop(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Shop]:
    """Return a factory that builds a Shop from rows passed by table name."""
    return lambda **tables: Shop(
        spark, write_tables(tmp_path_factory.mktemp("shop"), **tables)
    )
