"""Two example user-defined models. Any picklable object with a `predict` method is supported."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from scoreloom.features import Features
from scoreloom.functions.labels import is_binary
from scoreloom.operators.frames import collect_bounded

# Page view thresholds for bucketing visits into depth bands (inclusive lower bounds).
DEPTH_STEPS = (2, 4, 7, 10, 14, 20)


@dataclass(frozen=True)
class EngagementRules:
    """Rule-based model whose score saturates as page views increase, with a higher midpoint on mobile."""

    desktop_midpoint: float = 14.0
    mobile_midpoint: float = 18.0

    def predict(self, pdf: pd.DataFrame) -> np.ndarray:
        pageviews = (
            pdf["pageviews"].to_numpy(dtype=np.float64, na_value=0.0).clip(min=0.0)
        )
        is_mobile = pdf["is_mobile"].to_numpy(dtype=bool, na_value=False)
        midpoint = np.where(is_mobile, self.mobile_midpoint, self.desktop_midpoint)
        return pageviews**3 / (pageviews**3 + midpoint**3)


@dataclass(frozen=True)
class SegmentRates:
    """Conversion rate per (depth band, OS, device) segment. Rare segments fall back to their band's rate."""

    band_rates: list[float]
    segment_rates: dict[tuple[int, str | None, bool], float]

    def predict(self, pdf: pd.DataFrame) -> list[float]:
        pageviews = pdf["pageviews"].to_numpy(dtype=np.float64, na_value=0.0)
        bands = np.searchsorted(DEPTH_STEPS, pageviews, side="right").tolist()
        is_mobile = pdf["is_mobile"].to_numpy(dtype=bool, na_value=False).tolist()
        segments = zip(bands, pdf["os"].tolist(), is_mobile, strict=True)
        return [
            self.segment_rates.get(segment, self.band_rates[segment[0]])
            for segment in segments
        ]


def train_segment_rates(
    examples: DataFrame,
    features: Features,
    target: str,
    min_share: float = 0.001,
    prior_rows: int = 20,
) -> SegmentRates:
    """Compute each segment's conversion rate with Spark, smoothed toward the rate of its depth band.

    Only segments with at least `min_share` of the rows get their own rate, which bounds the model size.
    """
    band = sum(
        coalesce(col("pageviews") >= threshold, lit(False)).cast("int")
        for threshold in DEPTH_STEPS
    )
    is_mobile = coalesce("is_mobile", lit(False))
    labelled_df = examples.where(is_binary(col(target))).select(*features, target)
    labelled_df = labelled_df.withColumns({"band": band, "is_mobile": is_mobile})
    agg_exprs = [count("*").alias("n"), F.sum(target).alias("buyers")]

    band_counts = collect_bounded(
        labelled_df.groupBy("band").agg(*agg_exprs), "depth bands"
    )
    n_rows = sum(row.n for row in band_counts)
    global_rate = (sum(row.buyers for row in band_counts) + 1) / (n_rows + 2)
    band_rates = [global_rate] * (len(DEPTH_STEPS) + 1)
    for row in band_counts:
        band_rates[row.band] = (row.buyers + prior_rows * global_rate) / (
            row.n + prior_rows
        )

    segments_df = (
        labelled_df.groupBy("band", "os", "is_mobile")
        .agg(*agg_exprs)
        .where(col("n") >= min_share * n_rows)
    )
    segment_rates = {
        (row.band, row.os, row.is_mobile): (
            row.buyers + prior_rows * band_rates[row.band]
        )
        / (row.n + prior_rows)
        for row in collect_bounded(segments_df, "segments")
    }
    return SegmentRates(band_rates, segment_rates)
