"""Day-over-day drift of features and served scores. Only consecutive days that both have values are compared."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    date_sub,
    explode,
    lag,
    lit,
    when,
)

from scoreloom.functions.histograms import bin_number, histogram, jensen_shannon
from scoreloom.functions.labels import predicted_label
from scoreloom.operators.distances import (
    categorical_distances,
    numeric_distances,
    pair_with_previous,
)
from scoreloom.operators.distributions import raw_counts


def daily_categorical_drift(
    df: DataFrame, names: Sequence[str], time_column: str
) -> DataFrame:
    """Compute the largest day-over-day change in any value's share, per feature and day."""
    return _build_drift_report(
        categorical_distances(
            _pair_consecutive_days(df, names, "string", time_column), ["window_date"]
        )
    )


def daily_numeric_drift(
    df: DataFrame, names: Sequence[str], time_column: str
) -> DataFrame:
    """Compute each feature's day-over-day Jensen-Shannon divergence, binning over the two days' value range."""
    return _build_drift_report(
        numeric_distances(
            _pair_consecutive_days(df, names, "double", time_column), ["window_date"]
        )
    )


def daily_score_drift(requests: DataFrame) -> DataFrame:
    """Compute the count, positive share and drift of served scores in [0, 1], per model and day.

    The distance is null if the previous day has no scores.
    """
    day, score = col("window_date"), col("score")
    dated_df = requests.withColumn("window_date", col("logging_time").cast("date"))
    daily_stats = (
        dated_df.select("request_id", "model_name", day, "predictions")
        .distinct()
        .withColumn("score", explode("predictions"))
        .filter(score.between(0, 1))
        .withColumn("bin_no", bin_number(score, 0.0, 1.0))
        .groupBy("model_name", day)
        .agg(
            count("*").alias("n_scores"),
            avg(predicted_label(score)).alias("positive_share"),
            histogram(col("bin_no"), lit(1)).alias("bins"),
        )
    )
    window = Window.partitionBy("model_name").orderBy(day)
    previous_bins = when(
        lag(day).over(window) == date_sub(day, 1), lag("bins").over(window)
    )
    paired = daily_stats.withColumn("bins_before", previous_bins)
    distance = jensen_shannon(col("bins_before"), col("bins"))
    return paired.withColumn("distance", distance).drop("bins", "bins_before")


def _pair_consecutive_days(
    df: DataFrame, names: Sequence[str], sql_type: str, time_column: str
) -> DataFrame:
    dated_df = df.withColumn("window_date", col(time_column).cast("date"))
    counts = raw_counts(dated_df, names, sql_type, ["window_date"])
    return pair_with_previous(counts, "window_date", date_add("window_date", 1))


def _build_drift_report(distances: DataFrame) -> DataFrame:
    return distances.filter((col("n_base") > 0) & (col("n_current") > 0)).select(
        "feature",
        "window_date",
        col("n_current").alias("n_values"),
        col("n_base").alias("n_previous"),
        "distance",
    )
