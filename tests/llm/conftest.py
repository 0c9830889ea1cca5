import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents


@pytest.fixture(scope="session")
def corpus_dir(shop_dir: str) -> str:
    return shop_dir


@pytest.fixture(scope="session")
def corpus_db(corpus_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in ("documents", "benchmark", "labels"):
        connection.execute(
            f"CREATE TABLE {table} AS FROM read_parquet(?)",
            [f"{corpus_dir}/{table}.parquet"],
        )
    return connection


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    return documents(spark, EDGE_CASE_DOCUMENTS)


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return documents(spark, [])
