"""Data quality checks for the prediction log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from scoreloom.functions.labels import is_binary, nan_to_null
from scoreloom.operators.joins import salted_lookup_join
from scoreloom.schemas import EXECUTION, UPDATE_KEYS

RUN_KEYS = ["model_name", EXECUTION]


def audit_runs(log_df: DataFrame, versions: DataFrame) -> DataFrame:
    """Count each run's rows with a null ID, missing or non-binary label, duplicate entity or unregistered version."""
    label = nan_to_null(col("y_pred"))
    checks = {
        "n_null_id": col("entity_id").isNull(),
        "n_no_label": label.isNull(),
        "n_non_binary": label.isNotNull() & ~is_binary(label),
    }
    registered = versions.select(
        "model_name", "model_version_id", lit(True).alias("registered")
    ).distinct()
    run_counts = (
        log_df.groupBy(*RUN_KEYS, "model_version_id")
        .agg(
            count("*").alias("n_rows"),
            *(count_if(condition).alias(name) for name, condition in checks.items()),
        )
        .join(registered, ["model_name", "model_version_id"], "left")
        .groupBy(*RUN_KEYS)
        .agg(
            *(F.sum(name).alias(name) for name in ["n_rows", *checks]),
            count("*").alias("n_versions"),
            F.sum(when(col("registered"), 0).otherwise(col("n_rows"))).alias(
                "n_unregistered"
            ),
        )
    )
    entity_counts = log_df.groupBy(*RUN_KEYS).agg(
        count_distinct("entity_id").alias("n_entities")
    )
    n_duplicates = col("n_rows") - col("n_null_id") - col("n_entities")
    return run_counts.join(entity_counts, RUN_KEYS).select(
        *RUN_KEYS,
        "n_rows",
        *checks,
        n_duplicates.alias("n_duplicates"),
        "n_versions",
        "n_unregistered",
    )


def find_duplicate_update_keys(log_df: DataFrame) -> DataFrame:
    """Return duplicate update keys with their row count and distinct version and label counts.

    Duplicate keys are rare, so they are identified first to limit the expensive distinct counts to their rows.
    """
    valid_df = log_df.filter(col("entity_id").isNotNull())
    duplicate_keys = valid_df.groupBy(*UPDATE_KEYS).count().filter(col("count") > 1)
    return (
        salted_lookup_join(valid_df, duplicate_keys, UPDATE_KEYS, "left_semi")
        .groupBy(*UPDATE_KEYS)
        .agg(
            count("*").alias("n_rows"),
            count_distinct("model_version_id").alias("n_versions"),
            count_distinct(nan_to_null(col("y_pred"))).alias("n_labels"),
        )
    )
