from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from support import get_data_dir

from wickline.operators.layout import BLOCK_ROWS_SETTING, DEFAULT_BLOCK_ROWS
from wickline.scratch import scratch_path, scratch_scope
from wickline.session import build_local_session
from wickline.sources.lake import Lake


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--scale",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR that plans are tested on",
    )
    parser.addoption(
        "--block-rows",
        default=str(DEFAULT_BLOCK_ROWS),
        help="a low value makes the plans split their series",
    )


@pytest.fixture(scope="session")
def spark(pytestconfig: pytest.Config) -> Iterator[SparkSession]:
    session = build_local_session(
        4, {BLOCK_ROWS_SETTING: pytestconfig.getoption("--block-rows")}
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables(pytestconfig: pytest.Config) -> str:
    return get_data_dir(pytestconfig.getoption("--scale"))


@pytest.fixture
def lake(spark: SparkSession, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def scratch(spark: SparkSession) -> Iterator[Path]:
    """Yield the per-test scratch directory where plans write their models and reports."""
    with scratch_scope(spark):
        yield Path(scratch_path(spark, "any")).parent
