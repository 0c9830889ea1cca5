"""A logistic regression model defined by its weights."""

import json
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import array_size, coalesce, col, crc32, get, lit, when

from scoreloom.features import Features
from scoreloom.functions.json_values import nested_literal
from scoreloom.functions.labels import is_finite, sigmoid
from scoreloom.models.python_model import PythonModel

_IN_PROCESS_CHUNK_ROWS = 50_000
_CATEGORIES_PER_BUCKET = 8


@dataclass(frozen=True)
class LinearModel:
    """Scores rows as sigmoid(margin), where the margin is the intercept plus one term per feature.

    `weights` follows the model's feature order. A string feature has one weight per category, matched exactly;
    a numeric or boolean feature is multiplied by a single weight. Nulls, unknown categories and non-finite
    values contribute 0.

    Methods that build columns accept an optional `parameters` column of type `sql_type`. It supplies per-row
    weights, so one expression can evaluate all models with the same schema.
    """

    intercept: float
    weights: Mapping[str, float | Mapping[str, float]]

    @classmethod
    def constant(cls, margin: float, features: Features) -> Self:
        return cls(
            margin,
            {
                name: {} if dtype == "string" else 0.0
                for name, dtype in features.types.items()
            },
        )

    @classmethod
    def from_json(cls, text: str | bytes) -> Self:
        return cls(**json.loads(text))

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(self.weights)

    @property
    def sql_type(self) -> str:
        fields = (
            f"`{name}`: {'array<map<string, double>>' if isinstance(weight, Mapping) else 'double'}"
            for name, weight in self.weights.items()
        )
        return f"struct<intercept: double, weights: struct<{', '.join(fields)}>>"

    @property
    def sql_value(self) -> dict:
        """The model as a value of `sql_type`."""
        weights = {
            name: _bucket_weights(w) if isinstance(w, Mapping) else w
            for name, w in self.weights.items()
        }
        return {"intercept": self.intercept, "weights": weights}

    def weight_rows(self) -> Iterator[tuple[str, str, float]]:
        """Yield (feature, category, weight), excluding the intercept. Non-categorical features use category ''."""
        for name, weight in self.weights.items():
            by_category = weight if isinstance(weight, Mapping) else {"": weight}
            yield from (
                (name, category, value) for category, value in by_category.items()
            )

    def terms(self, parameters: Column | None = None) -> dict[str, Column]:
        weights = self._parameters(parameters)["weights"]

        def build_term(name: str) -> Column:
            if isinstance(self.weights[name], Mapping):
                bucket = crc32(col(name).cast("binary")) % array_size(weights[name])
                return get(weights[name], bucket.cast("int"))[col(name)]
            value = col(name).cast("double")
            return when(is_finite(value), weights[name] * value)

        return {name: coalesce(build_term(name), lit(0.0)) for name in self.weights}

    def margin(self, parameters: Column | None = None) -> Column:
        parameters = self._parameters(parameters)
        return sum(self.terms(parameters).values(), parameters["intercept"])

    def score(self, parameters: Column | None = None) -> Column:
        return sigmoid(self.margin(parameters))

    def predict(self, pdf: pd.DataFrame) -> np.ndarray:
        """Compute the same scores as `score` on a pandas DataFrame, for callers that treat the model as a black box."""
        margin = np.full(len(pdf), float(self.intercept))
        for name, weight in self.weights.items():
            if isinstance(weight, Mapping):
                codes, categories = pd.factorize(
                    pdf[name].to_numpy(), use_na_sentinel=False
                )
                margin += np.array(
                    [weight.get(category, 0.0) for category in categories]
                )[codes]
            else:
                values = pdf[name].to_numpy(dtype=np.float64, na_value=0.0)
                margin += weight * np.where(np.isfinite(values), values, 0.0)
        with np.errstate(over="ignore"):
            return 1.0 / (1.0 + np.exp(-margin))

    def as_python(self) -> PythonModel:
        return PythonModel.of(self.predict, self.features, _IN_PROCESS_CHUNK_ROWS)

    def _parameters(self, override: Column | None) -> Column:
        return (
            nested_literal(self.sql_value, self.sql_type)
            if override is None
            else override
        )


def _bucket_weights(weights: Mapping[str, float]) -> list[dict[str, float]]:
    """Bucket the weights into small maps by CRC32 of the category, because Spark map lookups are linear scans."""
    buckets = [{} for _ in range(len(weights) // _CATEGORIES_PER_BUCKET + 1)]
    for category, weight in weights.items():
        buckets[zlib.crc32(category.encode()) % len(buckets)][category] = weight
    return buckets
