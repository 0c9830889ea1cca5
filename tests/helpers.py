"""Helpers for building test inputs, comparing results, and loading the shop tables into DuckDB."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from scoreloom.models import Deployment, Model, ModelVersion
from scoreloom.operators.frames import local_frame
from scoreloom.queries.shop import SCHEMAS
from scoreloom.schemas import PREDICTION_LOG
from scoreloom.settings import ModelSettings

SPARK_TYPES = {
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with the shop tables loaded."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        # Use tables rather than views: Parquet statistics exclude NaN, so predicate pushdown would miss those rows.
        connection.execute(
            f"CREATE TABLE {table} AS FROM read_parquet(?)",
            [f"{data_dir}/{table}.parquet"],
        )
    return connection


def make_prediction_log_df(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a prediction log DataFrame from per-row overrides of the default values."""
    defaults = {
        "entity_id": "a",
        "y_pred": 1.0,
        "at": datetime(2020, 1, 1),
        "seconds": 86_400,
        "prediction_type": "batch",
        "model_version_id": "1",
        "model_name": "m",
        "model_id": "id",
        "y_actual": None,
        "explanation": None,
        "feature_skew": None,
    }
    return local_frame(
        spark, [list((defaults | row).values()) for row in rows], PREDICTION_LOG
    )


def make_deployment(model: Model, name: str = "m", **settings: object) -> Deployment:
    version = ModelVersion(
        name, "id", "1", f"models/{name}@1", datetime(2020, 1, 1), lambda: model
    )
    return Deployment(ModelSettings(name, "1", **settings), version)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def max_operator_output_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the largest output row count of any operator in its plan."""

    def subtree_max_rows(node) -> int:
        node_name = node.nodeName()
        metric = node.metrics().get("numOutputRows")
        if node_name == "AdaptiveSparkPlan" or node_name.endswith("QueryStage"):
            return subtree_max_rows(
                node.executedPlan() if node_name == "AdaptiveSparkPlan" else node.plan()
            )
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
        return max(
            [
                metric.get().value() if metric.isDefined() else 0,
                *map(subtree_max_rows, children),
            ]
        )

    df.collect()
    return subtree_max_rows(df._jdf.queryExecution().executedPlan())


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all rows in a deterministic order, optionally selecting only the given columns."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0.0:.7e}" if isinstance(value, float) else "" for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows are equal as multisets, comparing floats to about ten digits and treating NaNs as equal."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row == expected_row or all(
            _values_equal(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), (actual_row, expected_row)


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    expected = connection.sql(sql)
    assert df.dtypes == [
        (name, SPARK_TYPES[str(dtype)])
        for name, dtype in zip(expected.columns, expected.types)
    ]
    assert_same_rows(collect_sorted_rows(df), expected.fetchall())


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
