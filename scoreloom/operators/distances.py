"""Distances between a feature's base distribution, such as training data, and its current distribution.

Categorical features use the L-infinity distance, the largest difference in any value's share (Breck et al., 2019).
Numeric features use the Jensen-Shannon divergence over equal-width bins spanning both distributions. Nulls, NaN
and infinities are excluded, and the distance is null if either distribution is empty.

The functions take *paired counts*: rows of feature, feature_value, n_base and n_current, with one
comparison for each feature and combination of the `by` columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    explode,
    lit,
    max_by,
    min_by,
    posexplode,
    stack,
    struct,
    try_divide,
    when,
)

from scoreloom.features import Features
from scoreloom.functions.histograms import (
    bin_edge,
    bin_number,
    histogram,
    jensen_shannon,
    total,
)
from scoreloom.functions.labels import is_finite
from scoreloom.operators.frames import union_all
from scoreloom.operators.joins import broadcast_if_small

COUNT_COLUMNS = ("n_base", "n_current")


def pair_counts(base: DataFrame, current: DataFrame) -> DataFrame:
    """Union base and current counts into paired counts."""
    n, zero = col("n"), lit(0)
    return union_all(
        [
            base.withColumns({"n_base": n, "n_current": zero}),
            current.withColumns({"n_base": zero, "n_current": n}),
        ]
    ).drop("n")


def pair_with_previous(
    counts: DataFrame, period_column: str, next_period: Column
) -> DataFrame:
    """Build paired counts in which each period in `period_column` is the base for its `next_period`."""
    n, is_base = col("n"), col("_as_base")
    exploded = counts.filter(col(period_column).isNotNull()).withColumn(
        "_as_base", explode(lit([False, True]))
    )
    return exploded.withColumns(
        {
            period_column: when(is_base, next_period).otherwise(col(period_column)),
            "n_base": when(is_base, n).otherwise(0),
            "n_current": when(is_base, 0).otherwise(n),
        }
    ).drop("n", "_as_base")


def categorical_counts(
    counts: DataFrame, names: Sequence[str] | None = None
) -> DataFrame:
    """Filter counts to non-null values, optionally restricted to the features in `names`."""
    return _filter_features(counts, names).filter(col("feature_value").isNotNull())


def numeric_counts(counts: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Cast feature_value to double and filter counts to finite values."""
    value = col("feature_value").try_cast("double")
    return (
        _filter_features(counts, names)
        .withColumn("feature_value", value)
        .filter(is_finite(col("feature_value")))
    )


def share_difference(
    n_base: Column, base_total: Column, n_current: Column, current_total: Column
) -> Column:
    """Return the absolute difference between a value's base and current shares, or null if either total is 0."""
    return F.abs(try_divide(n_base, base_total) - try_divide(n_current, current_total))


def categorical_distances(paired: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each comparison's n_base and n_current totals, L-infinity distance and a top_value that attains it.

    A feature's cardinality can equal its row count, so its values are never collected into one partition. Among
    values with the same base count, only those with the lowest and highest current count can attain the distance,
    and N rows have fewer than sqrt(2N) + 1 distinct counts. Only these candidates are shuffled to a single task.
    """
    keys = [*by, "feature"]
    candidates = (
        _sum_by_value(paired, keys)
        .groupBy(*keys, "n_base")
        .agg(
            F.sum("n_base").alias("base_rows"),
            F.sum("n_current").alias("current_rows"),
            F.min("n_current").alias("fewest"),
            F.max("n_current").alias("most"),
            min_by("feature_value", struct("n_current", "feature_value")).alias(
                "rarest"
            ),
            max_by("feature_value", struct("n_current", "feature_value")).alias(
                "commonest"
            ),
        )
    )
    window = Window.partitionBy(*keys)
    totals = {
        f"{side}_total": F.sum(f"{side}_rows").over(window)
        for side in ("base", "current")
    }
    extremes = stack(lit(2), "fewest", "rarest", "most", "commonest").alias(
        "n_current", "value"
    )
    share_diff = share_difference(
        *map(col, ("n_base", "base_total", "n_current", "current_total"))
    )
    return (
        candidates.withColumns(totals)
        .select("*", extremes)
        .groupBy(*keys)
        .agg(
            F.max("base_total").alias("base_total"),
            F.max("current_total").alias("current_total"),
            F.max(share_diff).alias("distance"),
            max_by(
                "value", when(share_diff.isNotNull(), struct(share_diff, "value"))
            ).alias("top_value"),
        )
        .withColumnsRenamed({"base_total": "n_base", "current_total": "n_current"})
    )


def category_shares(paired: DataFrame) -> DataFrame:
    """Return each value's counts with base_share and current_share, which are null for an empty distribution."""
    counts = _sum_by_value(paired, ["feature"])
    # Safe to broadcast: one row per feature, regardless of data volume.
    totals = broadcast(
        counts.groupBy("feature").agg(
            *(F.sum(name).alias(f"{name}_total") for name in COUNT_COLUMNS)
        )
    )
    return counts.join(totals, "feature").select(
        "feature",
        "feature_value",
        *COUNT_COLUMNS,
        try_divide("n_base", "n_base_total").alias("base_share"),
        try_divide("n_current", "n_current_total").alias("current_share"),
    )


def aligned_histograms(paired: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build each comparison's n_base and n_current histograms over their combined range, lo to hi.

    The first pass finds the range and the second counts per bin, which avoids shuffling individual values.
    """
    keys = [*by, "feature"]
    counts = numeric_counts(paired)
    value = col("feature_value")
    ranges = counts.groupBy(*keys).agg(
        F.min(value).alias("lo"), F.max(value).alias("hi")
    )
    return (
        counts.join(broadcast_if_small(ranges), keys)
        .withColumn("bin_no", bin_number(value, col("lo"), col("hi")))
        .groupBy(*keys, "lo", "hi")
        .agg(
            *(histogram(col("bin_no"), col(name)).alias(name) for name in COUNT_COLUMNS)
        )
    )


def histogram_rows(paired: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Explode the aligned histograms into one row per bin, including empty bins."""
    bin_no = col("bin_no")
    lo = col("lo")
    hi = col("hi")
    bins = aligned_histograms(paired, by).select(
        "*", posexplode(arrays_zip(*COUNT_COLUMNS)).alias("bin_no", "counts")
    )
    return bins.select(
        *by,
        "feature",
        bin_no,
        bin_edge(bin_no, lo, hi).alias("lower_edge"),
        bin_edge(bin_no + 1, lo, hi).alias("upper_edge"),
        "counts.*",
    )


def numeric_distances(paired: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each comparison's n_base and n_current totals and Jensen-Shannon divergence."""
    distances = aligned_histograms(paired, by).withColumn(
        "distance", jensen_shannon(*map(col, COUNT_COLUMNS))
    )
    return distances.select(
        *by,
        "feature",
        *(total(col(name)).alias(name) for name in COUNT_COLUMNS),
        "distance",
    )


def feature_distances(
    paired: DataFrame, features: Features, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the appropriate distance for each feature's type, returning `by`, feature and distance."""
    measures = [
        (categorical_distances, features.categorical),
        (numeric_distances, features.numeric),
    ]
    return union_all(
        measure(_filter_features(paired, names), by).select(*by, "feature", "distance")
        for measure, names in measures
        if names
    )


def _filter_features(counts: DataFrame, names: Sequence[str] | None) -> DataFrame:
    return counts if names is None else counts.filter(col("feature").isin(list(names)))


def _sum_by_value(paired: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        categorical_counts(paired)
        .groupBy(*keys, "feature_value")
        .agg(*(F.sum(name).alias(name) for name in COUNT_COLUMNS))
    )
