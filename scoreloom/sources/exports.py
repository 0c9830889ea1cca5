"""Export query results to files and register them as external catalog tables."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scoreloom.errors import ConfigError
from scoreloom.sources.runs import Run

# Standard CSV: escape quotes by doubling, allow newlines in quoted fields and preserve whitespace.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"lineSep": "\n"},
    "csv": _CSV_OPTIONS,
}


def export_dataset(run: Run, name: str, df: DataFrame, file_format: str) -> str:
    """Write `df` to the run's `name` folder, overwriting any previous export, and return the path."""
    df.write.format(file_format).options(**_get_format_options(file_format)).mode(
        "overwrite"
    ).save(run.path(name))
    return run.path(name)


def register_table(
    spark: SparkSession, table: str, path: str, file_format: str, schema: StructType
) -> DataFrame:
    """Create or replace an external table over exported files and return it as a DataFrame.

    A replaced table's data files are preserved. Raise ConfigError if the existing table is not external,
    since dropping a managed table would delete its data.
    """
    options = _get_format_options(file_format)
    if file_format == "csv":
        # Null is written as an empty field and an empty string as "". The reader distinguishes them only if
        # nullValue is a sentinel that never occurs in the data.
        options = options | {"nullValue": uuid4().hex}
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ConfigError(
                f"{table} exists and is not an external table; choose another name"
            )
        spark.sql("DROP TABLE IDENTIFIER(:table)", {"table": table})
    return spark.catalog.createTable(table, path, file_format, schema, **options)


def export_table(run: Run, table: str, df: DataFrame, file_format: str) -> DataFrame:
    """Export `df`, register it as `table` only after the write succeeds, and return the table's rows."""
    return register_table(
        run.spark,
        table,
        export_dataset(run, table, df, file_format),
        file_format,
        df.schema,
    )


def _get_format_options(file_format: str) -> dict[str, str]:
    if file_format not in FORMAT_OPTIONS:
        raise ConfigError(
            f"unknown export format {file_format!r}; choose from {list(FORMAT_OPTIONS)}"
        )
    return FORMAT_OPTIONS[file_format]
