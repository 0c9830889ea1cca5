"""Streaming jobs that write to the prediction log: scoring incoming rows and labelling them as ground truth arrives.

A micro-batch rewrites a (day, model) partition only if it changes a row in that partition.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, least, struct, when

from scoreloom.functions.labels import nan_to_null
from scoreloom.functions.times import timestamp_literal
from scoreloom.models import Deployment
from scoreloom.operators.frames import (
    cached,
    collect_bounded,
    distinct_values,
    local_frame,
)
from scoreloom.operators.joins import salted_lookup_join, prefilter_by_keys
from scoreloom.operators.scoring import predict_entities, add_prediction_metadata
from scoreloom.operators.validity import PERIOD_KEYS, outcomes_per_period
from scoreloom.schemas import EXECUTION, EXPIRY
from scoreloom.sources.files import StorageFolder
from scoreloom.sources.prediction_log import PARTITION_COLUMNS, ModelDay, PredictionLog
from scoreloom.sources.runs import Run
from scoreloom.sources.tables import AtomicTable, ChangeId
from scoreloom.streaming.jobs import DAY_COLUMN, StreamJob


class ScoringStream(StreamJob):
    """Upserts one prediction per entity and day of `time_column`, scoring the row with the lowest `order_column`.

    A late-arriving row that sorts earlier replaces the prediction. Rows with a null entity or time are rejected
    and counted per batch in `rejections`.
    """

    def __init__(
        self,
        run: Run,
        log: PredictionLog,
        deployment: Deployment,
        entity_column: str,
        order_column: str,
        time_column: str,
    ):
        super().__init__(run)
        self.log, self.deployment = log, deployment
        self.entity_column = entity_column
        self.order_column = order_column
        self.time_column = time_column
        self.rejections = AtomicTable(
            run.spark, run.path("rejections"), "batch_no bigint, n_rejected bigint"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        day = when(
            col(self.entity_column).isNotNull(), col(self.time_column).cast("date")
        )
        return stream.select(
            self.entity_column,
            self.order_column,
            *self.deployment.model.features,
            day.alias(DAY_COLUMN),
        )

    def process(self, batch: DataFrame, change_id: ChangeId) -> None:
        counts_by_day: dict[date | None, int] = dict(
            collect_bounded(batch.groupBy(DAY_COLUMN).count(), "days")
        )
        rejection_counts = [(change_id.sequence, counts_by_day.pop(None, 0))]
        valid_df = batch.dropna(subset=DAY_COLUMN)
        predictions = predict_entities(
            valid_df,
            self.deployment.model,
            self.entity_column,
            self.order_column,
            [DAY_COLUMN],
        )
        log_records = add_prediction_metadata(
            predictions, self.deployment, col(DAY_COLUMN).cast("timestamp_ntz")
        )
        self.log.upsert(
            log_records,
            self.run.id,
            [(day, self.deployment.name) for day in counts_by_day],
            change_id,
        )
        self.rejections.append(
            local_frame(self.run.spark, rejection_counts, self.rejections.schema),
            change_id,
        )


class LabelStream(StreamJob):
    """Labels each logged prediction with the first outcome in its validity period, however late it arrives.

    The input is standard ground truth with an outcome_time. Unlabelled outcomes are ignored, and missing labels
    are not defaulted to 0. `applied` records the source outcome of each label, so that only an earlier outcome
    can overwrite it. An outcome applies only to predictions already logged when it arrives. Each batch reads only
    the (day, model) partitions whose latest expiry is at or after the batch's earliest outcome.
    """

    def __init__(self, run: Run, log: PredictionLog):
        super().__init__(run)
        self.log = log
        self._expiries = StorageFolder(run.spark, run.path("expiries"))
        self.applied = self.daily_table(
            "applied_outcomes",
            f"entity_id string, {EXECUTION} timestamp_ntz, prediction_window_sec bigint, outcome_id bigint",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        label = nan_to_null(col("y_actual")).alias("y_actual")
        return stream.select("entity_id", "outcome_id", "outcome_time", label).dropna()

    def process(self, batch: DataFrame, change_id: ChangeId) -> None:
        if self.applied.has(change_id):
            return
        with cached(batch) as outcomes, self.run.staging() as staging_path:
            min_time, max_time = outcomes.agg(
                F.min("outcome_time"), F.max("outcome_time")
            ).first()
            if min_time is None:
                return
            expiries = self._last_expiries()
            active_partitions = [
                (day, name)
                for day, name in expiries
                if day <= max_time.date() and expiries[day, name] >= min_time
            ]
            active_predictions = prefilter_by_keys(
                self.log.read(active_partitions).filter(
                    col(EXPIRY) >= timestamp_literal(min_time)
                ),
                outcomes,
                "entity_id",
            )

            matched_outcomes = outcomes_per_period(
                active_predictions, outcomes
            ).withColumn(DAY_COLUMN, col(EXECUTION).cast("date"))
            applied_outcomes = prefilter_by_keys(
                self.applied.read({day for day, _ in active_partitions}),
                outcomes,
                "entity_id",
            )
            applied_ids = applied_outcomes.select(
                struct(*PERIOD_KEYS).alias("period"), col("outcome_id").alias("rival")
            )
            is_superseded = (struct(*PERIOD_KEYS) == col("period")) & (
                col("rival") <= col("outcome_id")
            )
            matched_outcomes.join(
                applied_ids, is_superseded, "left_anti"
            ).write.parquet(staging_path)
            outcomes_to_apply = self.run.spark.read.schema(
                matched_outcomes.schema
            ).parquet(staging_path)

            labels = outcomes_to_apply.select(
                *PERIOD_KEYS, col("y_actual").alias("truth")
            )
            changed_df = salted_lookup_join(
                active_predictions, labels, PERIOD_KEYS, "inner"
            ).filter(~equal_null("y_actual", "truth"))
            affected_partitions = distinct_values(changed_df, *PARTITION_COLUMNS)
            self.log.update(
                labels,
                PERIOD_KEYS,
                {"y_actual": col("truth")},
                affected_partitions,
                change_id,
            )
            # Commit this last so that a replay after a partial failure selects the same outcomes.
            self.applied.append(outcomes_to_apply, change_id)

    def _last_expiries(self) -> dict[ModelDay, datetime]:
        """Return each partition's latest expiry. Cached by log folder, so a partition is reread only if it has a new folder."""
        latest_file = self._expiries.last("*.json")
        expiry_cache = self._expiries.read_json(latest_file) if latest_file else {}
        partitions = {
            folder: (date.fromisoformat(day), name)
            for folder, (day, name) in self.log.table.folders().items()
        }
        expiries = {
            partitions[folder]: datetime.fromisoformat(expiry_cache[folder])
            for folder in partitions.keys() & expiry_cache.keys()
        }
        if uncached_partitions := {
            partitions[folder] for folder in partitions.keys() - expiry_cache.keys()
        }:
            max_expiries = (
                self.log.read(uncached_partitions)
                .groupBy(*PARTITION_COLUMNS)
                .agg(F.max(least(EXPIRY, timestamp_literal(date.max))))
            )
            expiries |= {
                (day, name): expiry
                for day, name, expiry in collect_bounded(max_expiries, "model days")
            }
            next_version = (
                int(latest_file.removesuffix(".json")) + 1 if latest_file else 0
            )
            self._expiries.create_json(
                f"{next_version:012d}.json",
                {folder: str(expiries[partitions[folder]]) for folder in partitions},
            )
        return expiries
