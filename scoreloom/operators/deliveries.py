"""Processing of external service output: JSON explanations and plain-text anomaly reports from a monitor."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lit,
    posexplode,
    split,
    try_divide,
)

from scoreloom.functions.json_values import parse_json_object, json_value
from scoreloom.functions.text import (
    ANOMALY_MARKER,
    extract_number_field,
    extract_quoted_field,
)
from scoreloom.operators.frames import with_column_no_pushdown
from scoreloom.schemas import entity_id


def deduplicate_explanations(explanations: DataFrame, entity_column: str) -> DataFrame:
    """Keep one explanation per model and entity, or null if all are null.

    The maximum string is used as an arbitrary but deterministic tie-breaker.
    """
    valid_df = explanations.filter(col(entity_column).isNotNull())
    grouped = valid_df.groupBy(
        entity_id(explanations, entity_column, "the explanations"), "model_name"
    )
    return grouped.agg(F.max("explanation").alias("explanation"))


def feature_importance(
    explanations: DataFrame, features: Iterable[str], by: Sequence[str]
) -> DataFrame:
    """Compute the mean attribution, mean absolute attribution and importance per group and feature.

    Importance is the mean absolute attribution normalized within the group. Malformed explanations and
    missing entries are skipped rather than treated as 0.
    """
    attributions = parse_json_object(
        col("explanation"), "attributions: map<string, variant>"
    )["attributions"]
    parsed = with_column_no_pushdown(explanations, "attributions", attributions)
    per_feature = parsed.withColumn("feature", explode(lit(list(features))))
    value = json_value(col("attributions")[col("feature")], "double")
    means = (
        per_feature.select(*by, "feature", value.alias("value"))
        .groupBy(*by, "feature")
        .agg(
            count("value").alias("n_values"),
            avg("value").alias("mean_attribution"),
            avg(F.abs("value")).alias("mean_abs_attribution"),
        )
        .filter(col("n_values") > 0)
    )
    total = F.sum("mean_abs_attribution").over(Window.partitionBy(*by))
    return means.withColumn("importance", try_divide("mean_abs_attribution", total))


def parse_anomaly_reports(reports: DataFrame) -> DataFrame:
    """Parse file_text into one row per anomaly, with block_no (1-based), feature, distance and threshold.

    A truncated block still produces a row, with nulls for the missing fields.
    """
    blocks = reports.select(
        "*", posexplode(split("file_text", ANOMALY_MARKER)).alias("block_no", "block")
    )
    block = col("block")
    fields = {
        "feature": extract_quoted_field(block, "key"),
        "distance": extract_number_field(block, "distance"),
        "threshold": extract_number_field(block, "threshold"),
    }
    return (
        blocks.filter(col("block_no") > 0)
        .withColumns(fields)
        .drop("file_text", "block")
    )
