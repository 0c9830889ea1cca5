"""Helpers that give operators a consistent document schema, regardless of any extra input columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from scoreloom.schemas import require_columns, require_integer


def select_id_and_text(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    require_columns(docs, ["doc_id", "text"], "the table of documents")
    require_integer(docs, "doc_id", "the table of documents")
    return docs.select(
        col("doc_id").cast("bigint"), col("text").cast("string"), *extra_columns
    )


def wrap_rows(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, and nest the input in a `row` struct to avoid collisions with temporary columns."""
    return select_id_and_text(docs, struct("*").alias("row"))


def unwrap_rows(df: DataFrame) -> DataFrame:
    return df.select("row.*")


def document_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same `doc_id`."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("document")
