"""Queries that monitor training-serving skew and data drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from scoreloom.functions.sampling import hash_fraction
from scoreloom.operators import distributions
from scoreloom.operators.attribution import term_attribution_skew
from scoreloom.operators.dedup import number_duplicates
from scoreloom.operators.distances import (
    categorical_distances,
    category_shares,
    histogram_rows,
    numeric_distances,
    pair_counts,
)
from scoreloom.operators.distributions import raw_counts, value_counts
from scoreloom.operators.drift import (
    daily_categorical_drift,
    daily_numeric_drift,
    daily_score_drift,
)
from scoreloom.operators.frames import local_frame, union_with_label
from scoreloom.operators.requests import (
    instance_counts,
    window_statistics,
    with_monitoring_window,
)
from scoreloom.operators.sketches import (
    entity_reach,
    feature_quantiles,
    frequent_values,
)
from scoreloom.plans.batch_monitoring import BatchMonitor
from scoreloom.queries.shop import FEATURES, MONITORED, SCORING_DATE, Shop
from scoreloom.sources.runs import Run

SAMPLE_RATE = 0.25
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

_SIDE_NAMES = {
    "n_base": "n_training",
    "n_current": "n_serving",
    "base_share": "training_share",
    "current_share": "serving_share",
}


def batch_monitoring_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute skew between the training data and each model's batch for the scoring date, and flag anomalies."""
    return _batch_monitor(Shop(spark, sf_dir)).skew()


def drift_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute drift between each model's batch for the scoring date and its previous batch, and flag anomalies."""
    return _batch_monitor(Shop(spark, sf_dir)).drift()


def batch_health_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return skew, drift and attribution skew for each model's batch in one table, using shared statistics."""
    shop = Shop(spark, sf_dir)
    return _batch_monitor(shop).check_all(shop.deployments).rows


def feature_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each monitored feature in the training and serving data, then write and return the statistics."""
    datasets = _load_datasets(Shop(spark, sf_dir))
    profiles = {
        name: distributions.feature_statistics(df, MONITORED)
        for name, df in datasets.items()
    }
    return Run.scratch(spark, "profile").table(
        "statistics", lambda: union_with_label(profiles, "side")
    )


def category_frequencies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each category's training and serving frequency, and flag categories unseen in training."""
    shares = category_shares(
        _paired_counts(Shop(spark, sf_dir), MONITORED.categorical, "string")
    )
    return shares.withColumn("unseen", col("n_base") == 0).withColumnsRenamed(
        _SIDE_NAMES
    )


def numeric_histograms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build training and serving histograms of the numeric features using shared bins."""
    return histogram_rows(
        _paired_counts(Shop(spark, sf_dir), MONITORED.numeric, "double")
    ).withColumnsRenamed(_SIDE_NAMES)


def skew_categorical(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the L-infinity distance between the training and serving distributions of each categorical feature."""
    features = MONITORED.categorical
    return _fill_missing_features(
        categorical_distances(_paired_counts(Shop(spark, sf_dir), features, "string")),
        features,
    )


def skew_numeric(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the divergence between the training and serving distributions of each numeric feature."""
    features = MONITORED.numeric
    return _fill_missing_features(
        numeric_distances(_paired_counts(Shop(spark, sf_dir), features, "double")),
        features,
    )


def sampled_skew_estimate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate categorical skew from a 25% hash-based sample of visits, simulating a monitor that samples traffic."""
    shop = Shop(spark, sf_dir)
    features = FEATURES.categorical
    visits = number_duplicates(shop.table("visits").select("visit_id", *features))
    datasets = shop.table("training_rows"), visits.filter(
        hash_fraction(xxhash64("visit_id", "copy_no")) < SAMPLE_RATE
    )
    distances = categorical_distances(
        pair_counts(*(raw_counts(df, features, "string") for df in datasets))
    )
    return (
        _fill_missing_features(distances, features)
        .withColumnRenamed("n_serving", "n_sampled")
        .drop("top_value")
    )


def attribution_skew(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each feature's contribution to the margin between training and serving, per deployed model."""
    shop = Shop(spark, sf_dir)
    training_counts, serving_counts = (
        value_counts(df, FEATURES) for df in _load_datasets(shop).values()
    )
    return term_attribution_skew(
        training_counts, serving_counts, shop.deployments, FEATURES
    )


def drift_categorical(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute day-over-day drift in the categorical visit features."""
    return daily_categorical_drift(
        Shop(spark, sf_dir).table("visits"), MONITORED.categorical, "visit_time"
    )


def drift_numeric(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute day-over-day drift in the numeric visit features."""
    return daily_numeric_drift(
        Shop(spark, sf_dir).table("visits"), MONITORED.numeric, "visit_time"
    )


def served_score_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute day-over-day drift in the scores returned by each model's endpoint."""
    return daily_score_drift(Shop(spark, sf_dir).table("endpoint_requests"))


def serving_window_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily value counts of all logged online traffic in one batch, to rebuild or verify a monitor's state."""
    requests = Shop(spark, sf_dir).table("endpoint_requests")
    deduplicated_df = requests.select(
        "request_id", "model_name", "logging_time", "instances"
    ).distinct()
    return instance_counts(
        window_statistics(with_monitoring_window(deduplicated_df), FEATURES)
    )


def approx_feature_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate percentiles of the numeric features to detect shifts that equal-width bins miss."""
    return feature_quantiles(
        _union_datasets(Shop(spark, sf_dir)), MONITORED.numeric, PERCENTILES, ["side"]
    )


def approx_frequent_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find landing paths with a frequency of roughly 0.25% or more, separately for training and serving."""
    df = _union_datasets(Shop(spark, sf_dir))
    return frequent_values(
        df, "landing_path", min_share=0.0025, count_error=0.0004, by=["side"]
    )


def approx_scored_entities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily, trailing-week and cumulative counts of distinct members scored by each model."""
    return entity_reach(Shop(spark, sf_dir).table("prediction_log"))


def _batch_monitor(shop: Shop) -> BatchMonitor:
    run = Run.scratch(shop.spark, "monitor")
    return BatchMonitor(
        run,
        shop.models,
        FEATURES,
        shop.scoring_query(),
        shop.table("training_rows"),
        SCORING_DATE,
    )


def _load_datasets(shop: Shop) -> dict[str, DataFrame]:
    return {"training": shop.table("training_rows"), "serving": shop.table("visits")}


def _union_datasets(shop: Shop) -> DataFrame:
    return union_with_label(
        {name: df.select(*MONITORED) for name, df in _load_datasets(shop).items()},
        "side",
    )


def _paired_counts(shop: Shop, features: Sequence[str], sql_type: str) -> DataFrame:
    return pair_counts(
        *(raw_counts(df, features, sql_type) for df in _load_datasets(shop).values())
    )


def _fill_missing_features(distances: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a row with zero counts for each feature that has no values."""
    features_df = local_frame(
        distances.sparkSession, [(name,) for name in features], "feature string"
    )
    filled_df = features_df.join(distances, "feature", "left").fillna(
        0, ["n_base", "n_current"]
    )
    return filled_df.withColumnsRenamed(_SIDE_NAMES)
