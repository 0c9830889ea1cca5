"""DataFrame utilities, including a collect with a row limit."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, explode, lit
from pyspark.sql.types import StructType

from scoreloom.errors import TooLargeError

MAX_LOCAL_ROWS = 200_000


def collect_bounded(
    frame: DataFrame, description: str, max_rows: int = MAX_LOCAL_ROWS
) -> list[Row]:
    """Collect metadata such as settings or partition values. Raise instead of truncating if it exceeds `max_rows`."""
    rows = frame.take(max_rows + 1)
    if len(rows) > max_rows:
        raise TooLargeError(f"there are more than {max_rows} {description}")
    return rows


def distinct_values(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect distinct combinations of low-cardinality columns, such as the dates and models affected by a change."""
    rows = collect_bounded(
        frame.select(*columns).distinct(), f"values of {', '.join(columns)}"
    )
    return [tuple(row) for row in rows]


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows via Arrow, so Spark knows its size and can read it without a Python worker."""
    nullable_schema = StructType.fromDDL(schema).toNullable()
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(nullable_schema.names)
    }
    return spark.createDataFrame(pa.table(columns), nullable_schema)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a `with` block. Spark recomputes the partitions of a lost executor."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def with_column_no_pushdown(
    frame: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add a column and block predicate pushdown on it, so later filters reuse the computed value.

    With a plain `withColumn`, Spark would inline the expression into every predicate that references it.
    """
    return frame.withColumn(name, explode(array(expression)))


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def union_with_label(frames: dict[str, DataFrame], label_column: str) -> DataFrame:
    """Union DataFrames with the same schema, prepending each one's dict key as `label_column`."""
    return union_all(
        frame.select(lit(key).alias(label_column), "*") for key, frame in frames.items()
    )
