"""The stored prediction log, partitioned by execution date and model."""

from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit, when

from scoreloom.functions.labels import nan_to_null
from scoreloom.operators.frames import cached, distinct_values
from scoreloom.operators.joins import salted_lookup_join, prefilter_by_keys
from scoreloom.operators.matching import expiry
from scoreloom.schemas import (
    EXECUTION,
    EXPIRY,
    PREDICTION_LOG,
    UPDATE_KEYS,
    enforce_schema,
)
from scoreloom.sources.tables import AtomicTable, ChangeId
from scoreloom.windows import DateWindow

# run_id and input_id trace a prediction to its run and input row; both are null for imported rows.
STORED_SCHEMA = f"{PREDICTION_LOG}, {EXPIRY} timestamp_ntz, execution_dt date, run_id string, input_id bigint"
PARTITION_COLUMNS = ("execution_dt", "model_name")

_OPTIONAL_COLUMNS = {
    "y_actual": "double",
    "explanation": "string",
    "feature_skew": "string",
    "run_id": "string",
    "input_id": "bigint",
}

# Partition key (execution_dt, model_name). The log is read and rewritten at this granularity.
ModelDay = tuple[date, str]


class PredictionLog:
    """The prediction log table. Each write method takes a `ChangeId` and applies the change in full, at most once."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = AtomicTable(spark, path, STORED_SCHEMA, PARTITION_COLUMNS)

    def model_days(self) -> list[ModelDay]:
        return [
            (date.fromisoformat(day), model_name)
            for day, model_name in self.table.partitions()
        ]

    def read(self, partitions: Collection[ModelDay] | None = None) -> DataFrame:
        return self.table.read(partitions)

    def read_since(self, windows: Mapping[str, DateWindow]) -> DataFrame:
        """Read each given model's predictions from its window start on. Other partitions are pruned before listing."""
        partitions = self.model_days()
        return self.read(
            [
                (day, name)
                for day, name in partitions
                if name in windows and day >= windows[name].min_date
            ]
        )

    def append(self, rows: DataFrame, change: ChangeId) -> None:
        self.table.append(_to_stored_schema(rows), change)

    def replace(
        self, rows: DataFrame, partitions: Collection[ModelDay], change: ChangeId
    ) -> None:
        """Atomically overwrite the given partitions with `rows`. Readers see the old data until the commit succeeds."""
        self.table.replace(_to_stored_schema(rows), change, partitions)

    def update(
        self,
        source_df: DataFrame,
        join_keys: Sequence[str],
        assignments: Mapping[str, Column],
        partitions: Collection[ModelDay],
        change: ChangeId,
    ) -> int:
        """Update the given partitions, like UPDATE ... FROM, and return the number of rows this call matched.

        `source_df` must have at most one row per join key. Assignments may reference both log and source columns,
        whose names must differ. A matched row takes the assigned value even if it is null.
        """
        partitions = set(partitions).intersection(self.model_days())
        if not partitions or self.table.has(change):
            return 0
        matched = col("_matched")
        observation = Observation()

        def apply_updates(target_df: DataFrame) -> DataFrame:
            joined_df = salted_lookup_join(
                target_df, source_df.withColumn("_matched", lit(True)), join_keys
            )
            return joined_df.observe(
                observation, count(matched).alias("n")
            ).withColumns(
                {
                    name: when(matched, value).otherwise(col(name))
                    for name, value in assignments.items()
                }
            )

        self.table.rewrite(apply_updates, change, partitions)
        return observation.get["n"]

    def upsert(
        self,
        rows: DataFrame,
        run_id: str,
        partitions: Collection[ModelDay],
        change: ChangeId,
    ) -> None:
        """Upsert rows into the run's logged predictions, keeping the lowest input_id per entity and execution.

        New entities are appended. Only partitions with a replaced row are rewritten, in a separate commit that
        is skipped on replay.
        """
        if self.table.has(change):
            return
        join_keys = [*UPDATE_KEYS, "run_id"]
        existing_id = col("rival")
        with cached(
            _to_stored_schema(rows.withColumn("run_id", lit(run_id)))
        ) as new_df:
            existing_df = prefilter_by_keys(
                self.read(partitions), new_df, "entity_id"
            ).select(*join_keys, col("input_id").alias("rival"))
            upserts_df = new_df.join(existing_df, join_keys, "left").filter(
                existing_id.isNull() | (col("input_id") < existing_id)
            )
            with cached(upserts_df):
                updates_df = upserts_df.filter(existing_id.isNotNull()).drop("rival")
                self.table.rewrite(
                    lambda target_df: target_df.join(
                        updates_df, join_keys, "left_anti"
                    ).unionByName(updates_df),
                    ChangeId(f"{change.writer}/displace", change.sequence),
                    distinct_values(updates_df, *PARTITION_COLUMNS),
                )
                self.table.append(upserts_df.filter(existing_id.isNull()), change)


def quarantine_reason() -> Column:
    """Return the reason a raw log row is unusable by any job, or null if the row is valid."""
    return when(col("entity_id").isNull(), "null_entity_id").when(
        nan_to_null(col("y_pred")).isNull(), "no_label"
    )


def _to_stored_schema(rows: DataFrame) -> DataFrame:
    missing = {
        name: lit(None).cast(dtype)
        for name, dtype in _OPTIONAL_COLUMNS.items()
        if name not in rows.columns
    }
    derived = {EXPIRY: expiry(rows), "execution_dt": col(EXECUTION).cast("date")}
    return enforce_schema(
        rows.withColumns(missing | derived), STORED_SCHEMA, "the predictions"
    )
