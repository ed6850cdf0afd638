"""Shared fixtures: a local Spark session, per-test warehouses and input extracts."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_extract
from tillmark.session import build_session
from tillmark.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "4",
            # Tests reuse the same plans, and codegen costs more than processing their small inputs.
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to expose any dependence on the time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the extracts ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the extracts", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def typical_extract(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_extract(tmp_path_factory) -> str:
    return write_edge_case_extract(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["typical_extract", "awkward_extract"])
def extract(request) -> str:
    """Parametrize a test over the typical and edge-case extracts."""
    return request.getfixturevalue(request.param)
