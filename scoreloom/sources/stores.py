"""Tables that persist across runs."""

from pyspark.sql import SparkSession

from scoreloom.schemas import OOS_METRICS, TRAIN_METRICS
from scoreloom.sources.baselines import FeatureBaselines
from scoreloom.sources.prediction_log import PredictionLog
from scoreloom.sources.registry import ModelRegistry
from scoreloom.sources.tables import AtomicTable


class Stores:
    """The model registry, prediction log, both metric histories and feature baselines. All are initially empty."""

    def __init__(self, spark: SparkSession, folder: str):
        self.registry = ModelRegistry(spark, folder)
        self.predictions = PredictionLog(spark, f"{folder}/prediction_log")
        self.train_metrics = AtomicTable(
            spark, f"{folder}/train_metrics", TRAIN_METRICS
        )
        self.oos_metrics = AtomicTable(
            spark, f"{folder}/oos_metric_history", OOS_METRICS
        )
        self.feature_baselines = FeatureBaselines(spark, f"{folder}/feature_baselines")
