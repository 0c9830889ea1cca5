"""Daily evaluation metrics for online predictions, computed from the request and ground truth streams."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, lit, struct, when

from scoreloom.functions.metrics import (
    CONFUSION_CELLS,
    METRIC_NAMES,
    confusion_sums,
    metric_columns,
    example_count,
)
from scoreloom.functions.times import add_seconds
from scoreloom.operators.frames import cached, collect_bounded, local_frame, union_all
from scoreloom.operators.joins import salted_lookup_join, prefilter_by_keys
from scoreloom.operators.requests import explode_instances
from scoreloom.schemas import column_names
from scoreloom.sources.runs import Run
from scoreloom.sources.tables import ChangeId
from scoreloom.streaming.jobs import (
    DAY_COLUMN,
    Days,
    StreamJob,
    collect_distinct_days,
    shift_days,
    deduplicate_requests,
)

_DAY_SECONDS = 86_400
_CONFUSION_SCHEMA = ", ".join(f"{name} bigint" for name in CONFUSION_CELLS)


def union_requests_and_outcomes(requests: DataFrame, truth: DataFrame) -> DataFrame:
    """Union requests and positive outcomes for `OnlineMetrics`, so they share micro-batches and a checkpoint."""
    requests_df = requests.select(
        "request_id", "model_name", "logging_time", "instances", "predictions"
    )
    positives_df = (
        truth.filter(col("y_actual") == 1).select("entity_id", "outcome_time").dropna()
    )
    return requests_df.unionByName(positives_df, allowMissingColumns=True)


class OnlineMetrics(StreamJob):
    """Computes daily metrics. A prediction's label is positive if its entity has a positive outcome in the next 24 hours.

    A stream-stream join would pair every request of a high-traffic entity with every one of its outcomes.
    However, a 24-hour window covers the rest of one day and the start of the next, so the label depends only on
    the entity's latest positive outcome on the first day and its earliest on the second. Only the earliest and
    latest timestamps are therefore stored per entity and day.

    Confusion counts are stored alongside the metrics and updated incrementally. Each batch adds its new instances
    and reclassifies existing ones that its outcomes turn positive. No other instances are joined again.
    """

    def __init__(self, run: Run, entity_column: str):
        super().__init__(run)
        self.entity_column = entity_column
        self.served = self.daily_table(
            "served",
            "request_id bigint, model_name string, entity_id string, logging_time timestamp_ntz, y_pred double",
        )
        self.positives = self.daily_table(
            "positives",
            "entity_id string, earliest timestamp_ntz, latest timestamp_ntz",
        )
        metrics_schema = ", ".join(f"{name} double" for name in METRIC_NAMES)
        self.metrics = self.daily_table(
            "metrics",
            f"model_name string, {_CONFUSION_SCHEMA}, n_pairs bigint, {metrics_schema}",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn(
            DAY_COLUMN, coalesce("logging_time", "outcome_time").cast("date")
        )

    def process(self, batch: DataFrame, change_id: ChangeId) -> None:
        if self.served.has(change_id):
            return
        with cached(batch):
            days = collect_distinct_days(batch)
            requests = batch.filter(col("request_id").isNotNull()).drop(
                "entity_id", "outcome_time"
            )
            instances = explode_instances(
                deduplicate_requests(
                    requests,
                    prefilter_by_keys(self.served.read(days), requests, "request_id"),
                )
            )
            scored_df = instances.withColumnRenamed(
                self.entity_column, "entity_id"
            ).dropna(subset=["entity_id", "y_pred"])
            time_bounds = [
                F.min("outcome_time").alias("earliest"),
                F.max("outcome_time").alias("latest"),
            ]
            new_positives = (
                batch.dropna(subset="outcome_time")
                .groupBy("entity_id", DAY_COLUMN)
                .agg(*time_bounds)
            )
            with cached(
                scored_df.select(*column_names(self.served.schema))
            ) as new_instances, cached(new_positives):
                # Update metrics first: the deltas assume that rows in the other two tables are already counted.
                if not self.metrics.has(change_id):
                    self._add(
                        self._differences(new_instances, new_positives, days), change_id
                    )
                self.positives.append(new_positives, change_id)
                self.served.append(new_instances, change_id)

    def _differences(
        self, new_instances: DataFrame, new_positives: DataFrame, days: Days
    ) -> DataFrame:
        """Compute confusion count deltas per model and day from new instances and new positive outcomes."""
        join_keys = ["entity_id", DAY_COLUMN]
        is_new = col("is_new")
        existing_instances = prefilter_by_keys(
            self.served.read(shift_days(collect_distinct_days(new_positives), [-1, 0])),
            new_positives,
            "entity_id",
        )
        instances = _union_with_new_flag(existing_instances, new_instances)
        existing_positives = prefilter_by_keys(
            self.positives.read(shift_days(days, [-1, 0, 1])), instances, "entity_id"
        )
        outcomes = _union_with_new_flag(existing_positives, new_positives)
        same_day = outcomes.select(*join_keys, is_new, "latest")
        next_day = outcomes.select(
            "entity_id", date_sub(DAY_COLUMN, 1).alias(DAY_COLUMN), is_new, "earliest"
        )
        outcome_bounds = (
            same_day.unionByName(next_day, allowMissingColumns=True)
            .groupBy(*join_keys)
            .agg(
                _outcome_time_bounds(~is_new).alias("before"),
                _outcome_time_bounds(lit(True)).alias("after"),
            )
        )
        old_label = _has_outcome_within_day(col("before"))
        new_label = _has_outcome_within_day(col("after"))
        prediction = col("y_pred")
        changed_df = salted_lookup_join(instances, outcome_bounds, join_keys).filter(
            is_new | (old_label != new_label)
        )
        increments = confusion_sums(prediction, new_label, lit(1))
        decrements = confusion_sums(prediction, old_label, (~is_new).cast("int"))
        delta_exprs = (
            (inc - dec).alias(name)
            for name, inc, dec in zip(
                CONFUSION_CELLS, increments, decrements, strict=True
            )
        )
        return changed_df.groupBy("model_name", DAY_COLUMN).agg(*delta_exprs)

    def _add(self, deltas: DataFrame, change_id: ChangeId) -> None:
        rows = collect_bounded(deltas, "model days")
        local_deltas = local_frame(
            self.run.spark,
            rows,
            f"model_name string, {DAY_COLUMN} date, {_CONFUSION_SCHEMA}",
        )

        def apply_deltas(existing_df: DataFrame) -> DataFrame:
            grouped = (
                existing_df.select(*local_deltas.columns)
                .unionByName(local_deltas)
                .groupBy("model_name", DAY_COLUMN)
            )
            counts = grouped.agg(*(F.sum(name).alias(name) for name in CONFUSION_CELLS))
            return counts.withColumns({"n_pairs": example_count(), **metric_columns()})

        self.metrics.rewrite(apply_deltas, change_id, {row[DAY_COLUMN] for row in rows})


def _union_with_new_flag(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    return union_all(
        df.withColumn("is_new", lit(df is new_df)) for df in (existing_df, new_df)
    )


def _outcome_time_bounds(condition: Column) -> Column:
    latest = F.max(when(condition, col("latest")))
    earliest = F.min(when(condition, col("earliest")))
    return struct(latest.alias("latest"), earliest.alias("earliest"))


def _has_outcome_within_day(bounds: Column) -> Column:
    request_time = col("logging_time")
    return when(
        (bounds["latest"] >= request_time)
        | (bounds["earliest"] <= add_seconds(request_time, _DAY_SECONDS)),
        1,
    ).otherwise(0)
