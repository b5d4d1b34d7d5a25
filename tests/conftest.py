import os
from pathlib import Path

import pytest

from demand_signals.session import build_session
from demand_signals.sources.literals import create_literal_df
from demand_signals.sources.schemas import INPUTS
from tests.awkward import edge_case_tables
from tests.support import append_parquet_files


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # On tiny tables, the optimising JIT compiler, large memory pages and retained query plans only add overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.buffer.pageSize": "1m",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "5",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session settings for the duration of one test."""
    previous_settings = []

    def apply_overrides(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            previous_settings.append((key, spark.conf.get(key)))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in reversed(previous_settings):
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from a DDL schema and rows."""
    return lambda schema, *rows: create_literal_df(spark, rows, schema)


def sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables {name}.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return append_parquet_files(
        tmp_path_factory.mktemp("awkward"), **edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return append_parquet_files(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(INPUTS, ())
    )
