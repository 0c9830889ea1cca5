import os
from collections.abc import Iterator
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

from scoreloom.session import build_session
from scoreloom.sources.runs import Run
from tests.helpers import connect
from tests.odd_shop import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Deliberately not UTC: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def run(spark: SparkSession, tmp_path: Path) -> Run:
    return Run(spark, str(tmp_path / "runs"), "run")


@pytest.fixture
def query_run(run: Run, monkeypatch: pytest.MonkeyPatch) -> Run:
    """Patch `Run.scratch` so that queries use this test's run, and return that run."""
    monkeypatch.setattr(Run, "scratch", lambda spark, name: run)
    return run


@pytest.fixture(scope="session")
def shop_dir() -> str:
    """Return the path to a realistic dataset that is large enough for accuracy assertions."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def shop_db(shop_dir: str) -> duckdb.DuckDBPyConnection:
    return connect(shop_dir)


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def odd_db(odd_dir: str) -> duckdb.DuckDBPyConnection:
    return connect(odd_dir)
