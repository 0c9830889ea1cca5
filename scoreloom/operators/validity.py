"""Range join between predictions and the outcomes within their validity periods.

Joining on the entity and filtering on time would produce a cross product of predictions and outcomes for
hot keys. Instead, time is divided into hierarchical bins, from a microsecond to years. Outcomes are aggregated
per entity and bin, and each period is covered exactly by a few bins: a day starting at midnight needs one
day bin plus one for its inclusive endpoint. This reduces the range join to an equi-join with one match per bin.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
)

from scoreloom.functions.json_values import nested_literal
from scoreloom.functions.labels import fill_missing_labels
from scoreloom.functions.times import epoch_micros
from scoreloom.operators.frames import distinct_values
from scoreloom.operators.joins import (
    salted_lookup_join,
    materialize_if_small,
    adaptive_skew_join,
)
from scoreloom.schemas import EXECUTION

PERIOD_COLUMNS = (EXECUTION, "prediction_window_sec")
PERIOD_KEYS = ("entity_id", *PERIOD_COLUMNS)

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = 86_400 * _MICROS_PER_SECOND
# Bin sizes in microseconds; each evenly divides the next.
_BIN_SIZES_MICROS = (
    *(10**power for power in range(6)),
    *(seconds * _MICROS_PER_SECOND for seconds in (1, 10, 60, 600, 3_600, 21_600)),
    *(8**power * _MICROS_PER_DAY for power in range(8)),
)


def outcomes_per_period(log_df: DataFrame, truth_df: DataFrame) -> DataFrame:
    """Return the outcome count and first outcome for each logged entity and validity period that has outcomes.

    `truth_df` is standardized ground truth with an outcome_time column; duplicate outcomes are counted once. Both
    period bounds are inclusive. Output columns are the period keys, n_outcomes, outcome_id and y_actual.
    """
    periods_df = log_df.filter(
        col("entity_id").isNotNull() & (col("prediction_window_sec") >= 0)
    )
    period_bins = materialize_if_small(
        _split_into_bins(periods_df.select(*PERIOD_COLUMNS).distinct())
    )
    bin_sizes = nested_literal(
        [size for (size,) in distinct_values(period_bins.rows, "size")], "array<bigint>"
    )

    outcomes_df = truth_df.select(
        "entity_id",
        "outcome_id",
        "y_actual",
        epoch_micros(col("outcome_time")).alias("at"),
    )
    binned_df = (
        outcomes_df.dropna(subset=["entity_id", "at"])
        .distinct()
        .withColumn("size", explode(bin_sizes))
        .withColumns({"cell": _floor_to(col("at"), col("size")), "n_outcomes": lit(1)})
        .join(period_bins.join_side(), ["size", "cell"], "left_semi")
    )
    bin_stats_df = _aggregate_outcomes(binned_df, "entity_id", "size", "cell")
    log_bins_df = period_bins.joined_to(
        periods_df.select(*PERIOD_KEYS).distinct(), PERIOD_COLUMNS
    )
    return _aggregate_outcomes(
        adaptive_skew_join(log_bins_df, bin_stats_df, ["entity_id", "size", "cell"]),
        *PERIOD_KEYS,
    )


def match_within_validity(log_df: DataFrame, truth_df: DataFrame) -> DataFrame:
    """Return predictions with a non-null entity_id, adding n_outcomes and the first outcome's label (0 if none)."""
    outcomes_df = outcomes_per_period(log_df, truth_df).drop("outcome_id")
    joined_df = salted_lookup_join(
        log_df.filter(col("entity_id").isNotNull()).drop("y_actual"),
        outcomes_df,
        PERIOD_KEYS,
    )
    return joined_df.fillna(0, "n_outcomes").withColumn(
        "y_actual", fill_missing_labels(col("y_actual"))
    )


def _aggregate_outcomes(outcomes_df: DataFrame, *keys: str) -> DataFrame:
    return outcomes_df.groupBy(*keys).agg(
        F.sum("n_outcomes").alias("n_outcomes"),
        F.min("outcome_id").alias("outcome_id"),
        min_by("y_actual", "outcome_id").alias("y_actual"),
    )


def _split_into_bins(periods_df: DataFrame) -> DataFrame:
    """Split each period into the bins (size, start) that fit within it but whose parent bin does not."""
    levels = nested_literal(
        [
            {"size": size, "coarser": parent_size}
            for size, parent_size in zip(
                _BIN_SIZES_MICROS, (*_BIN_SIZES_MICROS[1:], None)
            )
        ],
        "array<struct<size: bigint, coarser: bigint>>",
    )
    size = col("size")
    parent_size = col("coarser")
    start = epoch_micros(col(EXECUTION))
    stop = start + col("prediction_window_sec") * _MICROS_PER_SECOND + 1

    # Full bins of this size span [lo, hi). Exclude [inner_lo, inner_hi), which is covered by larger bins.
    lo = _ceil_to(start, size)
    hi = _floor_to(stop, size)
    inner_lo = least(_ceil_to(start, parent_size), hi)
    inner_hi = greatest(_floor_to(stop, parent_size), inner_lo)
    edge_ranges = array(
        *(
            struct(a.alias("first"), b.alias("end"))
            for a, b in [(lo, inner_lo), (inner_hi, hi)]
        )
    )
    return (
        periods_df.select("*", inline(levels))
        .select("*", inline(edge_ranges))
        .filter(col("first") < col("end"))
        .select(
            *PERIOD_COLUMNS,
            size,
            explode(sequence("first", col("end") - size, size)).alias("cell"),
        )
    )


def _floor_to(micros: Column, size: Column) -> Column:
    return micros - pmod(micros, size)


def _ceil_to(micros: Column, size: Column) -> Column:
    return micros + pmod(-micros, size)
