"""Shared fixtures for the Spark session and input data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import odd_inputs, shop
from tillhouse.schemas import INPUT_SCHEMAS
from tillhouse.session import build_session
from tillhouse.sources.inputs import Source


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # An unusual UTC offset exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_folder() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_folder() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_folder() -> str:
    return data_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    for name, rows in odd_inputs.tables().items():
        odd_inputs.add_file(data_dir, name, rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in INPUT_SCHEMAS:
        odd_inputs.add_file(data_dir, name, [])
    return str(data_dir)


@pytest.fixture(scope="session")
def source(spark: SparkSession) -> Source:
    return shop.source(spark)
