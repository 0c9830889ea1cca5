"""Read and write the prediction/ground-truth pairs that an evaluation exports for downstream consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scoreloom.functions.times import format_utc
from scoreloom.schemas import EXECUTION, PAIRS, enforce_schema
from scoreloom.sources.runs import Run


def write_pairs(run: Run, pairs: DataFrame) -> str:
    """Write the `PAIRS` columns to the run's folder, with the execution time as a UTC string; return the path."""
    run.table(
        "pairs",
        lambda: enforce_schema(
            pairs.withColumn(EXECUTION, format_utc(col(EXECUTION))), PAIRS, "the pairs"
        ),
    )
    return run.path("pairs")


def read_pairs(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PAIRS).parquet(path)
