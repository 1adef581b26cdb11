"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from skyledger.session import build_session
from skyledger.stores.warehouse import Warehouse

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local session in a time zone with a DST transition on 2026-03-08, which must not affect any result."""
    session = build_session(
        os.cpu_count(),
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "6g",
            # Allow the sessions of concurrent jobs to share compiled code.
            "spark.sql.artifact.isolation.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    """Return an empty scratch warehouse."""
    return Warehouse.scratch(spark)


@pytest.fixture
def lasting(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """Return an empty persistent warehouse."""
    return Warehouse.open(spark, f"lasting_{uuid4().hex}", str(tmp_path / "warehouse"))


@pytest.fixture(params=["warehouse", "lasting"])
def any_warehouse(request: pytest.FixtureRequest) -> Warehouse:
    """Parametrize a test over the scratch and persistent warehouses."""
    return request.getfixturevalue(request.param)
