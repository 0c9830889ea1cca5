"""I/O for folders of UTF-8 text, either line by line (e.g. test sets) or as whole files (e.g. reports)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, substr, url_decode

from scoreloom.sources.files import StorageFolder


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write (file_name, line) rows to a new folder.

    Each name becomes a `file_name=<name>` partition of part files, so a large file can be written in parallel.
    """
    balanced_df = lines.select("file_name", "line").hint("rebalance", "file_name")
    balanced_df.write.partitionBy("file_name").text(folder, lineSep="\n")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read (file_name, line) rows from plain text files or from the output of `write_lines`.

    The trailing newline is optional. Filtering on file_name prunes files without reading them.
    """
    if StorageFolder(spark, folder).count("file_name=*"):
        return (
            spark.read.schema("line string, file_name string")
            .text(folder, lineSep="\n")
            .select("file_name", "line")
        )
    lines = spark.read.schema("line string").text(folder, lineSep="\n")
    return lines.select(
        _decode_uri(col("_metadata.file_name")).alias("file_name"), "line"
    )


def read_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read each non-empty file as one row of file_path (relative to `folder`) and file_text."""
    files_df = spark.read.schema("file_text string").text(
        folder, wholetext=True, recursiveFileLookup=True
    )
    prefix = StorageFolder(spark, folder).child("")
    relative_path = substr(
        _decode_uri(col("_metadata.file_path")), lit(len(prefix) + 1)
    )
    return files_df.select(relative_path.alias("file_path"), "file_text")


def _decode_uri(uri: Column) -> Column:
    """Decode a path that Spark reports as a URI. Unlike in form encoding, '+' is a literal character."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))
