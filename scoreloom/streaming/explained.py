"""Model-agnostic online attribution skew monitoring, using sampled Shapley values for each served instance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    posexplode,
    try_divide,
    when,
)

from scoreloom.features import Features
from scoreloom.functions.labels import is_finite
from scoreloom.models import Deployment
from scoreloom.operators.alerts import build_threshold_table, with_anomaly
from scoreloom.operators.dedup import number_duplicates
from scoreloom.operators.frames import cached, union_all
from scoreloom.operators.requests import sample_requests, with_monitoring_window
from scoreloom.operators.shapley import (
    DEFAULT_PATHS,
    attribution_column,
    sampled_shapley,
)
from scoreloom.sources.baselines import VERSION_KEY, json_checksum
from scoreloom.sources.runs import Run
from scoreloom.sources.tables import AtomicTable, ChangeId
from scoreloom.streaming.jobs import DAY_COLUMN, Days, RequestJob, upsert_counts

# Decimal sums are order-independent, so attribution shares do not depend on batching or partitioning.
_MAGNITUDE_TYPE = "decimal(38, 15)"
_SUMS_SCHEMA = (
    f"feature string, magnitude {_MAGNITUDE_TYPE}, n_rows bigint, n_unexplained bigint"
)
_VERSION_SCHEMA = "model_name string, model_version_id string"
_RESULT_SCHEMA = f"""
    {_VERSION_SCHEMA}, window_start timestamp_ntz, feature string, n_instances bigint, training_share double,
    serving_share double, distance double, threshold double, anomaly boolean
"""


class ExplainedAttributionMonitor(RequestJob):
    """Compares each feature's share of total absolute attribution against `training`, per deployment and window.

    Models are treated as black boxes. Each row's `paths` feature permutations are seeded only by its request ID
    and position. Rows that a model cannot score with some features masked are excluded from the shares and counted
    by `n_unexplained`. Training attributions are computed once per version. After a new deployment, existing
    results stay associated with their original version.
    If `sampled` is set, requests are sampled at each model's sample_rate.
    """

    def __init__(
        self,
        run: Run,
        features: Features,
        deployments: Sequence[Deployment],
        training: DataFrame,
        paths: int = DEFAULT_PATHS,
        sampled: bool = False,
    ):
        super().__init__(run)
        self.features = features
        self.training = training
        self.paths = paths
        self.sampled = sampled
        self.deployments = [
            deployment
            for deployment in deployments
            if deployment.settings.attrib_skew_thresholds
        ]
        self.training_sums = AtomicTable(
            run.spark,
            run.path("training_sums"),
            f"{_VERSION_SCHEMA}, {_SUMS_SCHEMA}",
            VERSION_KEY,
        )
        self.serving_sums = self.daily_table(
            "serving_sums",
            f"{_VERSION_SCHEMA}, window_start timestamp_ntz, {_SUMS_SCHEMA}",
        )
        self.results = self.daily_table("attribution_results", _RESULT_SCHEMA)
        self.alerts = self.daily_table("attribution_alerts", _RESULT_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        models = {
            deployment.name: deployment.settings for deployment in self.deployments
        }
        sample_rates = {
            name: model.sample_rate for name, model in models.items() if self.sampled
        }
        requests = sample_requests(
            stream.filter(col("model_name").isin(list(models))), sample_rates
        )
        windowed_df = with_monitoring_window(
            requests,
            {name: model.monitor_interval_hrs for name, model in models.items()},
        )
        return windowed_df.select(
            "request_id", "model_name", "window_start", DAY_COLUMN, "instances"
        )

    def absorb(self, requests: DataFrame, days: Days, change_id: ChangeId) -> None:
        self._explain_training()
        window_columns = ["window_start", DAY_COLUMN]
        seed_columns = ["request_id", "_position"]
        instances = requests.select(
            "*", posexplode("instances").alias("_position", "_instance")
        )
        feature_columns = (col("_instance")[name].alias(name) for name in self.features)
        with cached(
            instances.select(
                "model_name", *window_columns, *seed_columns, *feature_columns
            )
        ) as serving_df:
            attribution_sums = union_all(
                self._sums(
                    serving_df.filter(col("model_name") == deployment.name),
                    deployment,
                    seed_columns,
                    window_columns,
                )
                for deployment in self.deployments
            )
            upsert_counts(
                self.serving_sums,
                attribution_sums,
                ["magnitude", "n_rows", "n_unexplained"],
                days,
                change_id,
            )
        self.results.replace(
            self._compare(self.serving_sums.read(days)), change_id, days
        )
        self.alerts.replace(self.results.read(days).filter("anomaly"), change_id, days)

    def n_unexplained(self) -> dict[str, int]:
        """Count the training rows and served instances that could not be explained, across all versions."""
        first_feature_total = F.sum(
            when(col("feature") == next(iter(self.features)), col("n_unexplained"))
        )
        tables = {
            "n_unexplained_training": self.training_sums,
            "n_unexplained_serving": self.serving_sums,
        }
        return {
            name: table.read().agg(first_feature_total).first()[0] or 0
            for name, table in tables.items()
        }

    def _explain_training(self) -> None:
        stored_versions = self.training_sums.partitions()
        if new_deployments := [
            d for d in self.deployments if d.version.key not in stored_versions
        ]:
            training_df = number_duplicates(self.training.select(*self.features))
            version_keys = [d.version.key for d in new_deployments]
            attribution_sums = union_all(
                self._sums(training_df, d, training_df.columns, [])
                for d in new_deployments
            )
            self.training_sums.replace(
                attribution_sums,
                self.run.change(f"training_{json_checksum(version_keys)}"),
                version_keys,
            )

    def _sums(
        self,
        df: DataFrame,
        deployment: Deployment,
        seed_columns: Sequence[str],
        group_keys: Sequence[str],
    ) -> DataFrame:
        attributions = sampled_shapley(
            df, deployment.model, seed_columns, self.paths, self.features.baseline
        )
        magnitudes = {
            name: F.abs(attribution_column(name)) for name in deployment.model.features
        }
        is_valid = is_finite(sum(magnitudes.values()))
        totals = attributions.groupBy(*group_keys).agg(
            *(
                F.sum(when(is_valid, magnitude).cast(_MAGNITUDE_TYPE)).alias(name)
                for name, magnitude in magnitudes.items()
            ),
            count("*").alias("n_rows"),
            count_if(~is_valid).alias("n_unexplained"),
        )
        feature_totals = totals.unpivot(
            [*group_keys, "n_rows", "n_unexplained"],
            list(magnitudes),
            "feature",
            "magnitude",
        )
        return feature_totals.withColumns(
            dict(zip(VERSION_KEY, map(lit, deployment.version.key), strict=True))
        )

    def _compare(self, serving_sums: DataFrame) -> DataFrame:
        thresholds = {
            deployment.name: deployment.settings.attrib_skew_thresholds
            for deployment in self.deployments
        }
        join_keys = [*VERSION_KEY, "feature"]
        training_shares = _with_share(
            self.training_sums.read(), VERSION_KEY, "training_share"
        ).select(*join_keys, "training_share")
        joined_df = (
            _with_share(serving_sums, [*VERSION_KEY, "window_start"], "serving_share")
            .join(
                build_threshold_table(self.run.spark, thresholds, self.features),
                ["model_name", "feature"],
            )
            .join(training_shares, join_keys, "left")
            .withColumnRenamed("n_rows", "n_instances")
        )
        return with_anomaly(
            joined_df.withColumn(
                "distance", F.abs(col("training_share") - col("serving_share"))
            )
        )


def _with_share(
    attribution_sums: DataFrame, group_keys: Sequence[str], output_column: str
) -> DataFrame:
    total = F.sum("magnitude").over(Window.partitionBy(*group_keys))
    return attribution_sums.withColumn(
        output_column, try_divide(col("magnitude").cast("double"), total.cast("double"))
    )
