"""Distribution distances between a training baseline and many groups, such as models or monitoring windows.

Results match those of `distances`, but avoid the O(groups * values) cost of replicating the baseline
for every group.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    lag,
    least,
    lit,
    sequence,
    sort_array,
    transform,
    when,
)

from scoreloom.features import Features
from scoreloom.functions.histograms import (
    N_BINS,
    bin_number,
    histogram,
    jensen_shannon,
    min_value_in_bin,
)
from scoreloom.operators.cumulative import bucket_bounds, add_cumulative_counts
from scoreloom.operators.distances import (
    categorical_counts,
    numeric_counts,
    share_difference,
)
from scoreloom.operators.frames import with_column_no_pushdown, union_all
from scoreloom.operators.joins import (
    SizedSummary,
    broadcast_if_small,
    prefilter_by_keys,
    materialize_if_small,
)

# Row limit for broadcasting the numeric range summary, as each row holds a thousand bucket bounds.
_MAX_BROADCAST_SPANS = 4_000


class Baseline:
    """Training value counts, as returned by `value_counts`, used to measure the skew of each `by` group.

    If the counts include some of the `by` columns, such as the model name, each group is compared with the
    baseline rows that match on those columns. Aggregates that require a shuffle are computed once, so streaming
    jobs should reuse the same `Baseline` across micro-batches.
    """

    def __init__(self, counts: DataFrame, features: Features, by: Sequence[str]):
        self._counts = counts
        self._features = features
        self._keys = [*by, "feature"]
        self._shared = [name for name in self._keys if name in counts.columns]

    def skew_of(self, counts: DataFrame) -> DataFrame:
        """Return the distance per `by` group and feature, where both the group and the baseline have values."""
        distance_dfs = []
        if names := self._features.categorical:
            count_dfs = categorical_counts(self._counts, names), categorical_counts(
                counts, names
            )
            distance_dfs.append(
                _categorical_skew(*count_dfs, self._levels, self._keys, self._shared)
            )
        if names := self._features.numeric:
            count_dfs = numeric_counts(self._counts, names), numeric_counts(
                counts, names
            )
            distance_dfs.append(
                _numeric_skew(*count_dfs, self._spans, self._keys, self._shared)
            )
        return union_all(distance_dfs)

    @cached_property
    def totals(self) -> DataFrame:
        """The non-null count of each feature, in column `n`."""
        return broadcast_if_small(
            categorical_counts(self._counts)
            .groupBy(*self._shared)
            .agg(F.sum("n").alias("n"))
        )

    @cached_property
    def _levels(self) -> SizedSummary:
        return materialize_if_small(
            _levels(
                categorical_counts(self._counts, self._features.categorical),
                self._shared,
            )
        )

    @cached_property
    def _spans(self) -> SizedSummary:
        value = col("feature_value")
        numeric_df = numeric_counts(self._counts, self._features.numeric)
        aggs = [
            F.min(value).alias("base_lo"),
            F.max(value).alias("base_hi"),
            bucket_bounds(value).alias("bounds"),
        ]
        return materialize_if_small(
            numeric_df.groupBy(*self._shared).agg(*aggs), _MAX_BROADCAST_SPANS
        )


def compute_baseline_skew(
    baseline: DataFrame, counts: DataFrame, features: Features, by: Sequence[str]
) -> DataFrame:
    """Compute skew against a single-use baseline. See `Baseline.skew_of`."""
    return Baseline(baseline, features, by).skew_of(counts)


def _categorical_skew(
    baseline: DataFrame,
    counts: DataFrame,
    levels: SizedSummary,
    keys: list[str],
    join_keys: list[str],
) -> DataFrame:
    """Compute the L-infinity distance between the group and baseline relative frequencies.

    The largest difference occurs either at a value in the group or at the most frequent baseline value missing
    from it. A value's *level* is its baseline count. The most frequent missing value is on a level the group only
    partly covers, on the level just below one present in the group, or on the top level.
    """
    level = col("level")
    filtered_baseline = prefilter_by_keys(baseline, counts, "feature_value")
    level_stats_df = (
        counts.join(
            filtered_baseline.withColumnRenamed("n", "level"),
            [*join_keys, "feature_value"],
            "left",
        )
        .fillna(0, "level")
        .groupBy(*keys, level)
        .agg(
            count("*").alias("n_seen"),
            F.sum("n").alias("n"),
            F.min("n").alias("fewest"),
            F.max("n").alias("most"),
        )
        .join(levels.join_side(), [*join_keys, "level"])
    )
    group_window = Window.partitionBy(*keys)
    max_missing_level = greatest(
        when(col("n_seen") < col("n_on_level"), level),
        when(
            lag(level, default=0).over(group_window.orderBy(level))
            < col("level_below"),
            col("level_below"),
        ),
        when(F.max(level).over(group_window) < col("top_level"), col("top_level")),
    )
    base_total = col("base_total")
    group_total = F.sum("n").over(group_window)
    max_diff = greatest(
        share_difference(level, base_total, col("fewest"), group_total),
        share_difference(level, base_total, col("most"), group_total),
        max_missing_level / base_total,
    )
    return (
        level_stats_df.withColumn("gap", max_diff)
        .groupBy(*keys)
        .agg(F.max("gap").alias("distance"))
    )


def _levels(baseline: DataFrame, keys: list[str]) -> DataFrame:
    """Return each feature's distinct frequencies (fewer than sqrt(2N) for N rows), plus level 0 for unseen values."""
    level = col("level")
    feature_window = Window.partitionBy(*keys)
    levels_df = baseline.select(*keys, explode(array("n", lit(0))).alias("level"))
    return (
        levels_df.groupBy(*keys, level)
        .agg(count("*").alias("n_on_level"))
        .withColumns(
            {
                "level_below": lag(level, default=0).over(
                    feature_window.orderBy(level)
                ),
                "top_level": F.max(level).over(feature_window),
                "base_total": F.sum(level * col("n_on_level")).over(feature_window),
            }
        )
    )


def _numeric_skew(
    baseline: DataFrame,
    counts: DataFrame,
    base_ranges: SizedSummary,
    keys: list[str],
    join_keys: list[str],
) -> DataFrame:
    """Compare the group and baseline histograms using Jensen-Shannon divergence.

    A group with values outside the baseline range gets its own bins, which only requires looking up the
    baseline's cumulative counts at their ten upper edges.
    """
    value = col("feature_value")
    lo = col("lo")
    hi = col("hi")
    range_keys = [*join_keys, "lo", "hi"]
    ranges = materialize_if_small(
        counts.groupBy(*keys)
        .agg(F.min(value).alias("lo"), F.max(value).alias("hi"))
        .join(base_ranges.join_side(), join_keys)
        .select(
            *keys,
            least("lo", "base_lo").alias("lo"),
            greatest("hi", "base_hi").alias("hi"),
        )
    )
    bins_df = (
        ranges.rows.select(*range_keys)
        .distinct()
        .withColumn("next_bin", explode(sequence(lit(1), lit(N_BINS))))
    )
    edges = SizedSummary(
        with_column_no_pushdown(
            bins_df, "limit", min_value_in_bin(col("next_bin"), lo, hi)
        ),
        ranges.is_small,
    )
    cumulative = sort_array(collect_list("n_below"))
    bin_counts = transform(
        cumulative, lambda n, index: n - coalesce(get(cumulative, index - 1), lit(0))
    )
    base_df = (
        add_cumulative_counts(baseline, edges, base_ranges, join_keys)
        .groupBy(*range_keys)
        .agg(bin_counts.alias("base"))
    )

    binned_df = ranges.joined_to(counts, keys).withColumn(
        "bin_no", bin_number(value, lo, hi)
    )
    current_df = binned_df.groupBy(*keys, lo, hi).agg(
        histogram(col("bin_no"), col("n")).alias("current")
    )
    return current_df.join(base_df, range_keys).select(
        *keys, jensen_shannon(col("base"), col("current")).alias("distance")
    )
