from __future__ import annotations

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.odd_bronze import write_dirty_bronze
from tests.support import write_bronze
from tillhouse.lake import Lake
from tillhouse.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_conf = {
        "spark.driver.memory": "4g",
        # Tests run thousands of tiny jobs, so the optimizing JIT compiler only adds overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.shuffle.sort.bypassMergeThreshold": "1",
        "spark.sql.shuffle.partitions": "8",
        "spark.local.dir": str(tmp_path_factory.mktemp("local")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Override the Spark session config for one test and restore it on teardown."""
    original_conf = {}

    def apply_overrides(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def lake(tmp_path) -> Lake:
    return Lake(str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def odd_bronze(tmp_path_factory) -> str:
    """Write a small bronze layer containing nulls, ties, duplicates and malformed values."""
    return write_dirty_bronze(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_bronze(tmp_path_factory) -> str:
    return write_bronze(tmp_path_factory.mktemp("empty"))
