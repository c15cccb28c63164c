"""Shared fixtures: a session-scoped SparkSession, test directories and config overrides."""

import os
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from martwright import build_session
from martwright.sources.folders import Folder
from tests.building import FORCE_SHUFFLE_SETTINGS, make_arrow_table, changed_settings

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "martwright-tests",
        master="local[*]",
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory containing the sample datasets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    """Return a per-test state folder that does not exist yet."""
    return Folder(spark, str(tmp_path / "state"))


@pytest.fixture
def frame(spark) -> Callable:
    """Return a factory that builds a DataFrame from a schema string and tuple or dict rows."""
    return lambda schema, rows: spark.createDataFrame(
        make_arrow_table(schema, rows), schema
    )


@pytest.fixture
def configure(spark) -> Iterator[Callable[[Mapping[str, str]], None]]:
    """Yield a function that overrides session settings for the rest of the test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(changed_settings(spark, settings))


@pytest.fixture(params=["small", "large"])
def at_any_scale(request, configure) -> None:
    """Run a test twice: with defaults, then forcing the paths for tables too large to broadcast."""
    if request.param == "large":
        configure(FORCE_SHUFFLE_SETTINGS)
