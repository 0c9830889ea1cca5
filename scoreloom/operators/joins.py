"""Join strategies for skewed keys."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    desc,
    explode,
    lit,
    map_from_arrays,
    octet_length,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, DatetimeType, NumericType

from scoreloom.functions.json_values import nested_literal
from scoreloom.operators.frames import MAX_LOCAL_ROWS

# Approximate row count above which a key is hot. Sampling is only used to detect hot keys; every row is joined.
HOT_KEY_ROWS = 30_000
SAMPLE_SHARE = 0.001
_MAX_SALTED_KEYS = 1_000
_MAX_SALTS = 10_000
_MAX_BROADCAST_BYTES = 32 * 2**20
_FIXED_WIDTH = (BooleanType, DatetimeType, NumericType)


def salted_lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Left, inner or semi join `rows`, whose keys should be cheap to scan, to a lookup table with few rows per key.

    Hot keys are salted by source partition ID, which distributes even exact duplicates and is stable across
    task retries. Only the lookup rows for hot keys are replicated, once per salt.
    Hot keys beyond the salting limit are left to adaptive query execution (AQE).
    """
    salt_counts = {} if _will_be_broadcast(table) else _hot_key_salt_counts(rows, keys)
    if not salt_counts:
        return rows.join(table, list(keys), how)
    # Equal values of different types hash differently, so cast the keys on both sides to their types in `rows`.
    key_hash = xxhash64(
        *(col(name).try_cast(rows.schema[name].dataType) for name in keys)
    )
    salt_map = map_from_arrays(
        *(
            nested_literal(list(part), "array<bigint>")
            for part in (salt_counts, salt_counts.values())
        )
    )
    n_salts = when(key_hash.isin(list(salt_counts)), salt_map[key_hash]).otherwise(1)
    exploded_salts = explode(sequence(lit(0), n_salts - 1))
    return _join_with_extra_key(
        rows, spark_partition_id() % n_salts, table, exploded_salts, keys, how
    )


def adaptive_skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two inputs that are too expensive to scan twice, relying on AQE to handle skew.

    Spark splits a skewed partition only when both sides come directly from the join's own shuffle. A side that
    was just aggregated by the join keys would skip that shuffle; adding their hash as a join key forces it.
    """
    return _join_with_extra_key(
        left, F.hash(*keys), right, F.hash(*keys), keys, "inner"
    )


class SizedSummary(NamedTuple):
    """A summary DataFrame and whether it is known to be small enough to broadcast."""

    rows: DataFrame
    is_small: bool

    def join_side(self, *distinct_columns: str) -> DataFrame:
        """Return the rows, or the distinct values of the given columns, with a broadcast hint if small."""
        side = (
            self.rows.select(*distinct_columns).distinct()
            if distinct_columns
            else self.rows
        )
        return broadcast(side) if self.is_small else side

    def joined_to(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Inner join to `rows`, using a broadcast join if the summary is small and an AQE skew join otherwise."""
        return (
            rows.join(self.join_side(), list(keys))
            if self.is_small
            else adaptive_skew_join(rows, self.rows, keys)
        )


def materialize_if_small(
    summary: DataFrame, max_rows: int = MAX_LOCAL_ROWS
) -> SizedSummary:
    """Evaluate a summary eagerly and materialize it if it is small; a large one is left for a shuffle join.

    Spark estimates an aggregate's size from its input, so it would otherwise shuffle an entire table to join
    it with a few rows of its own totals.
    """
    head = _nullify_if_oversized(summary.limit(max_rows + 1)).toArrow()
    if (
        head.num_rows > max_rows
        or head["_fits"].null_count
        or head.nbytes > _MAX_BROADCAST_BYTES
    ):
        return SizedSummary(summary, is_small=False)
    return SizedSummary(
        summary.sparkSession.createDataFrame(
            head.drop_columns("_fits"), summary.schema
        ),
        is_small=True,
    )


def broadcast_if_small(summary: DataFrame, max_rows: int = MAX_LOCAL_ROWS) -> DataFrame:
    """Prepare a summary for a single join, adding a broadcast hint only if `materialize_if_small` finds it small."""
    return materialize_if_small(summary, max_rows).join_side()


def prefilter_by_keys(existing: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Prefilter `existing` to the keys in `batch`, so a later join avoids shuffling a large table for a small batch.

    `existing` is returned unfiltered if Spark would broadcast it anyway or the batch's key set is too large.
    """
    if _will_be_broadcast(existing):
        return existing
    batch_keys = materialize_if_small(batch.select(key).distinct())
    return (
        existing.join(batch_keys.join_side(), key, "left_semi")
        if batch_keys.is_small
        else existing
    )


def _nullify_if_oversized(head: DataFrame) -> DataFrame:
    """Add `_fits` to a row-limited DataFrame. Null it and the variable-width columns if they are too large to collect."""
    variable_width_columns = [
        field.name
        for field in head.schema
        if not isinstance(field.dataType, _FIXED_WIDTH)
    ]
    if not variable_width_columns:
        return head.withColumn("_fits", lit(True))
    row_bytes = octet_length(
        concat_ws("", *(col(name).cast("string") for name in variable_width_columns))
    )
    # The rows are already in a single partition, unless the optimizer removed the limit as redundant.
    fits = (
        F.sum(row_bytes).over(Window.partitionBy(spark_partition_id()))
        <= _MAX_BROADCAST_BYTES
    )
    flagged = head.coalesce(1).withColumn("_fits", when(fits, True))
    return flagged.withColumns(
        {name: when(col("_fits"), col(name)) for name in variable_width_columns}
    )


def _will_be_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within Spark's auto-broadcast join threshold."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def _hot_key_salt_counts(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map each hot key's hash to a salt count proportional to its sampled row count."""
    sample_counts = (
        rows.select(*keys).sample(SAMPLE_SHARE, seed=0).groupBy(xxhash64(*keys)).count()
    )
    hot_keys = sample_counts.filter(col("count") > HOT_KEY_ROWS * SAMPLE_SHARE)
    hot_key_counts = dict(hot_keys.orderBy(desc("count")).take(_MAX_SALTED_KEYS))
    rows_per_salt = max(
        HOT_KEY_ROWS * SAMPLE_SHARE, sum(hot_key_counts.values()) / _MAX_SALTS
    )
    return {
        key_hash: math.ceil(count / rows_per_salt)
        for key_hash, count in hot_key_counts.items()
    }


def _join_with_extra_key(
    left: DataFrame,
    left_extra: Column,
    right: DataFrame,
    right_extra: Column,
    keys: Sequence[str],
    how: str,
) -> DataFrame:
    joined = left.withColumn("_extra", left_extra).join(
        right.withColumn("_extra", right_extra), [*keys, "_extra"], how
    )
    return joined.drop("_extra")
