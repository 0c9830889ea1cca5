"""Streaming jobs that sample logged requests and detect late arrivals."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from scoreloom.operators.requests import (
    arrived_late,
    instance_count,
    sample_requests,
    with_monitoring_window,
)
from scoreloom.sources.runs import Run
from scoreloom.sources.tables import ChangeId
from scoreloom.streaming.jobs import (
    DAY_COLUMN,
    Days,
    RequestJob,
    StreamJob,
    upsert_counts,
    collect_distinct_days,
    deduplicate_requests,
)


class RequestSampler(StreamJob):
    """Samples whole requests at each model's rate (1.0 if unset), deduplicates them and appends them to `kept`."""

    def __init__(self, run: Run, schema: str, rates: Mapping[str, float]):
        super().__init__(run)
        self.rates = rates
        self.kept = self.daily_table(
            "sampled_requests", f"{schema}, sample_rate double"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return sample_requests(stream, self.rates).withColumn(
            DAY_COLUMN, col("logging_time").cast("date")
        )

    def process(self, batch: DataFrame, change_id: ChangeId) -> None:
        self.kept.append(
            deduplicate_requests(batch, self.kept.read(collect_distinct_days(batch))),
            change_id,
        )


class LateRequests(RequestJob):
    """Counts, per model and day, the requests a monitor would miss if its windows closed `grace` after midnight.

    Late requests are also written to the `late` side output.
    """

    def __init__(self, run: Run, schema: str, grace: timedelta = timedelta(hours=1)):
        super().__init__(run)
        self.grace = grace
        self.late = self.daily_table("late_requests", schema)
        self.counts = self.daily_table(
            "counts",
            "model_name string, n_on_time bigint, n_late bigint, n_late_instances bigint",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        flagged_df = with_monitoring_window(stream).withColumn(
            "late", arrived_late(self.grace)
        )
        # Only late requests are stored, so null out on-time payloads to reduce shuffle size.
        return flagged_df.withColumns(
            {
                name: when(col("late"), col(name))
                for name in ("instances", "predictions")
            }
        )

    def absorb(self, requests: DataFrame, days: Days, change_id: ChangeId) -> None:
        is_late = col("late")
        agg_exprs = {
            "n_on_time": count_if(~is_late),
            "n_late": count_if(is_late),
            "n_late_instances": F.sum(when(is_late, instance_count()).otherwise(0)),
        }
        counts = requests.groupBy("model_name", DAY_COLUMN).agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )
        self.late.append(requests.filter(is_late), change_id)
        upsert_counts(self.counts, counts, agg_exprs, days, change_id)
