"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from barcast.cluster.limits import IntSetting
from barcast.cluster.session import get_session
from barcast.sources.tables import table_path
from tests.market import make_synthetic_market
from tests.support import table


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.master": "local[4]",
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "3g",
        # The tests run thousands of tiny jobs, where the optimising JIT compiler and large buffers only add overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC",
        "spark.buffer.pageSize": "2m",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with a half-hour offset and daylight saving to expose time-zone-dependent results.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = get_session("barcast-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the market tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def market_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the six tables of a small synthetic market to a temporary directory and return its path."""
    output_dir = tmp_path_factory.mktemp("market")
    for name, rows in make_synthetic_market().items():
        table(spark, name, rows).coalesce(2).write.parquet(
            table_path(str(output_dir), name)
        )
    return str(output_dir)


@pytest.fixture
def set_limit(spark: SparkSession) -> Iterator[Callable[[IntSetting, int], None]]:
    """Override a size limit for one test, so that small inputs exercise the code path for large data."""
    overridden_keys = []

    def override_limit(limit: IntSetting, value: int) -> None:
        overridden_keys.append(limit.key)
        spark.conf.set(limit.key, value)

    yield override_limit
    for key in overridden_keys:
        spark.conf.unset(key)
