"""Flag anomalies by comparing distances with thresholds. Features without a threshold are not monitored."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from scoreloom.operators.frames import local_frame

Thresholds = Mapping[str, Mapping[str, float]]

# In small batches, a difference in proportions can equal the drift threshold but exceed it through floating-point
# error (0.4 - 0.3 > 0.1). The tolerance keeps these ties from being flagged as anomalies.
DRIFT_TOLERANCE = 1e-12


def build_threshold_table(
    spark: SparkSession, thresholds: Thresholds, features: Iterable[str]
) -> DataFrame:
    """Flatten `thresholds` into one row per model and feature, ignoring unknown features."""
    rows = [
        (model_name, feature, feature_thresholds[feature])
        for feature in features
        for model_name, feature_thresholds in thresholds.items()
        if feature in feature_thresholds
    ]
    return local_frame(
        spark, rows, "model_name string, feature string, threshold double"
    )


def with_anomaly(checks: DataFrame, tolerance: float = 0.0) -> DataFrame:
    """Add an `anomaly` flag: true if distance exceeds threshold by more than `tolerance`, false if either is null."""
    exceeds_threshold = col("distance") - col("threshold") > tolerance
    return checks.withColumn("anomaly", coalesce(exceeds_threshold, lit(False)))


def check_distances(
    thresholds: DataFrame, distances: DataFrame, tolerance: float = 0.0
) -> DataFrame:
    """Left join `thresholds` to `distances` on the key columns of `distances`, and flag anomalies."""
    join_keys = [name for name in distances.columns if name != "distance"]
    checks = thresholds.join(distances, join_keys, "left").select(
        *join_keys, "distance", "threshold"
    )
    return with_anomaly(checks, tolerance)
