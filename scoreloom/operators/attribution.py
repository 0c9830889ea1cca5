"""Attribution skew: the difference in each feature's contribution to model output between training and serving.

A feature's *share* is its total absolute attribution divided by the total across features, or null if that is 0.
Both public functions return model_name, feature, training_share, serving_share, distance, threshold and anomaly.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from scoreloom.features import Features
from scoreloom.functions.labels import is_finite
from scoreloom.models import Deployment
from scoreloom.operators.alerts import build_threshold_table, with_anomaly
from scoreloom.operators.frames import local_frame
from scoreloom.operators.shapley import attribution_column
from scoreloom.settings import ModelSettings


def term_attribution_skew(
    training_counts: DataFrame,
    serving_counts: DataFrame,
    deployments: Sequence[Deployment],
    features: Features,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute attribution skew for linear models, using their terms as attributions.

    Each term depends on a single feature, so both inputs are value counts and no rows need scoring. If
    `serving_counts` has a model_name column, each model uses its own counts, further grouped by the `by` columns.
    """
    weights = local_frame(
        serving_counts.sparkSession,
        [
            (deployment.name, *row)
            for deployment in deployments
            for row in deployment.model.weight_rows()
        ],
        "model_name string, feature string, category string, weight double",
    )
    thresholds = _thresholds(
        serving_counts.sparkSession,
        [deployment.settings for deployment in deployments],
        features,
    )
    if by:
        thresholds = (
            serving_counts.select("model_name", *by)
            .distinct()
            .join(thresholds, "model_name")
        )
    training_shares = _term_shares(training_counts, weights, features, [])
    return _compare(
        thresholds,
        training_shares,
        _term_shares(serving_counts, weights, features, by),
        by,
    )


def explained_attribution_skew(
    training_df: DataFrame,
    serving_df: DataFrame,
    model: ModelSettings,
    features: Sequence[str],
) -> DataFrame:
    """Compute attribution skew for any model from training and serving rows with attribution columns."""
    magnitudes = {name: F.abs(attribution_column(name)) for name in features}
    thresholds = _thresholds(serving_df.sparkSession, [model], features)
    return _compare(
        thresholds,
        _shares(training_df, [], magnitudes),
        _shares(serving_df, [], magnitudes),
        [],
    )


def _thresholds(
    spark: SparkSession, models: Sequence[ModelSettings], features: Iterable[str]
) -> DataFrame:
    thresholds = {
        model.model_name: dict.fromkeys(features) | dict(model.attrib_skew_thresholds)
        for model in models
    }
    return build_threshold_table(spark, thresholds, features)


def _term_shares(
    counts: DataFrame, weights: DataFrame, features: Features, by: Sequence[str]
) -> DataFrame:
    feature = col("feature")
    value = col("feature_value")
    is_string = feature.isin(features.of_type("string"))
    numeric_value = value.try_cast("double")
    abs_value = when(is_string | (value == "true"), 1.0).when(
        is_finite(numeric_value), F.abs(numeric_value)
    )
    keys = [name for name in ("model_name", "feature") if name in counts.columns]
    exposure = counts.groupBy(
        *keys, *by, when(is_string, value).otherwise("").alias("category")
    ).agg(F.sum(col("n") * abs_value).alias("exposure"))
    abs_term_sum = col("exposure") * F.abs("weight")
    magnitudes = {name: when(feature == name, abs_term_sum) for name in features}
    return _shares(
        exposure.join(weights, [*keys, "category"]), ["model_name", *by], magnitudes
    )


def _shares(
    df: DataFrame, by: Sequence[str], magnitudes: Mapping[str, Column]
) -> DataFrame:
    sums = df.groupBy(*by).agg(
        *(F.sum(magnitude).alias(name) for name, magnitude in magnitudes.items())
    )
    total = sum(map(col, magnitudes))
    shares = [try_divide(name, total).alias(name) for name in magnitudes]
    return sums.fillna(0.0, list(magnitudes)).unpivot(
        list(by), shares, "feature", "share"
    )


def _compare(
    df: DataFrame,
    training_shares: DataFrame,
    serving_shares: DataFrame,
    by: Sequence[str],
) -> DataFrame:
    share_dfs = {"training_share": training_shares, "serving_share": serving_shares}
    for share_column, shares in share_dfs.items():
        join_keys = [name for name in shares.columns if name != "share"]
        df = df.join(shares.withColumnRenamed("share", share_column), join_keys, "left")
    distance = F.abs(col("training_share") - col("serving_share"))
    return with_anomaly(
        df.select(
            "model_name",
            *by,
            "feature",
            *share_dfs,
            distance.alias("distance"),
            "threshold"
        )
    )
