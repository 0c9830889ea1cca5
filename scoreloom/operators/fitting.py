"""Logistic regression on unscaled features, fitted with Newton-CG over Spark aggregations.

MLlib's solver standardises every feature. With L2 regularisation on the unscaled weights, a category that
occurs once in n rows then increases the condition number by a factor of about n. Newton's method is
scale-invariant and needs only a few passes.
"""

import json
import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    count_if,
    desc,
    exp,
    greatest,
    inline,
    lit,
    log1p,
    struct,
    when,
)

from scoreloom.errors import SingleClassError
from scoreloom.features import Features
from scoreloom.functions.json_values import MAX_LITERAL_BYTES, nested_literal
from scoreloom.functions.labels import is_binary, is_finite, sigmoid
from scoreloom.models import LinearModel
from scoreloom.operators.frames import cached, local_frame

logger = logging.getLogger(__name__)

DEFAULT_PENALTY = 0.0005
# The model is embedded in every query plan, so cap the number of categories and the total size of their names.
# Regularisation keeps the optimal weight below 0.001 anyway for a category rarer than one in a million.
MAX_CATEGORIES = 1_000_000
MAX_CATEGORY_BYTES = MAX_LITERAL_BYTES // 2
# The dense Hessian block of the most frequent features is collected and used as the preconditioner. Its size
# affects the number of passes per Newton step, not the step itself.
COUPLED_WEIGHTS = 1_000
_MAX_CONJUGATE_STEPS = 25
_RESIDUAL_SHARE = 1e-3
_MIN_PROFILES_PER_TASK = 2_000
_SUMMATION_NOISE = 1e-12


@dataclass(frozen=True)
class LogisticFit:
    """A fitted model with its final objective value and the number of Newton passes over the data."""

    model: LinearModel
    objective: float
    passes: int
    converged: bool
    n_categories_without_weight: int = 0

    @property
    def warnings(self) -> list[str]:
        messages = (
            []
            if self.converged
            else [f"the logistic fit did not converge in {self.passes} passes"]
        )
        n_rare = self.n_categories_without_weight
        return messages + (
            [f"the {n_rare} rarest categories do not fit in a model and weigh 0"]
            if n_rare
            else []
        )


class _NewtonState(NamedTuple):
    weights: np.ndarray
    objective: float
    step: np.ndarray
    expected_gain: float
    possible_gain: float


def fit_logistic(
    examples: DataFrame,
    features: Features,
    target: str,
    penalty: float = DEFAULT_PENALTY,
    tolerance: float = 1e-8,
    max_passes: int = 100,
    coupled_weights: int = COUPLED_WEIGHTS,
) -> LogisticFit:
    """Minimise the mean log loss plus `penalty` times the squared L2 norm of the weights, excluding the intercept.

    Only examples labelled 0 or 1 are used. The fit converges when the remaining relative improvement in the
    objective is within `tolerance`. If `max_passes` is reached first, the result is marked as not converged.
    """
    if penalty <= 0:
        raise ValueError("the penalty must be positive")
    count_exprs = [
        count("*").alias("_rows"),
        count_if(col(target) == 1).alias("_positives"),
    ]
    with cached(
        examples.filter(is_binary(col(target))).groupBy(*features).agg(*count_exprs)
    ) as profiles:
        n_profiles, n_rows, n_positives = profiles.agg(
            count("*"), F.sum("_rows"), F.sum("_positives")
        ).first()
        if not n_positives or n_positives == n_rows:
            raise SingleClassError(f"column {target} must hold both 0 and 1")
        scalars = features.of_type("boolean", "bigint", "double")
        categories, n_rare = _categories_by_frequency(
            profiles, features.of_type("string")
        )
        start = np.zeros(1 + len(scalars) + len(categories))
        start[0] = math.log(n_positives / (n_rows - n_positives))
        # Spark does not coalesce the small partitions of a cached DataFrame, which would add overhead to every pass.
        n_partitions = math.ceil(n_profiles / _MIN_PROFILES_PER_TASK)
        with cached(
            _encode_features(profiles, scalars, categories).coalesce(n_partitions)
        ) as encoded:
            evaluate = partial(
                _evaluate_objective, encoded, n_rows, penalty, coupled_weights
            )
            best, passes = _minimise(evaluate, start, tolerance, max_passes)

    converged = best.possible_gain <= tolerance * best.objective
    fit = LogisticFit(
        _decode_model(best.weights, features, scalars, categories),
        best.objective,
        passes,
        converged,
        n_rare,
    )
    for warning in fit.warnings:
        logger.warning(warning)
    return fit


def fit_or_constant(
    examples: DataFrame, features: Features, target: str
) -> LogisticFit:
    """Fit the default logistic model, falling back to a constant smoothed rate if only one class is present."""
    try:
        return fit_logistic(examples, features, target)
    except SingleClassError as error:
        logger.warning("%s; training a constant model", error)
        n_pos, n_neg = examples.agg(
            *(count_if(col(target) == label) for label in (1, 0))
        ).first()
        return LogisticFit(
            LinearModel.constant(math.log((n_pos + 1) / (n_neg + 1)), features),
            math.nan,
            0,
            True,
        )


def train_logistic(examples: DataFrame, features: Features, target: str) -> LinearModel:
    """Run `fit_or_constant` and return only the model."""
    return fit_or_constant(examples, features, target).model


def _categories_by_frequency(
    profiles: DataFrame, string_columns: Sequence[str]
) -> tuple[list[tuple[str, str]], int]:
    """Return the most frequent (feature, category) pairs within the size limits, and the number of pairs dropped."""
    if not string_columns:
        return [], 0
    unpivoted = profiles.unpivot(
        "_rows", list(string_columns), "feature", "category"
    ).dropna(subset="category")
    counts = unpivoted.groupBy("feature", "category").agg(F.sum("_rows").alias("n"))
    most_frequent = [
        row[:2]
        for row in counts.orderBy(desc("n"), "feature", "category").take(
            MAX_CATEGORIES + 1
        )
    ]
    cumulative_sizes = accumulate(
        len(json.dumps(category)) for _, category in most_frequent[:MAX_CATEGORIES]
    )
    selected = most_frequent[
        : sum(size <= MAX_CATEGORY_BYTES for size in cumulative_sizes)
    ]
    return selected, (
        counts.count() - len(selected) if len(selected) < len(most_frequent) else 0
    )


def _encode_features(
    profiles: DataFrame, scalars: Sequence[str], categories: Sequence[tuple[str, str]]
) -> DataFrame:
    """Encode each profile as a sparse vector `entries` of (weight index, value); index 0 is the intercept."""

    def make_entry(index: Column | int, value: Column | float) -> Column:
        return struct(
            lit(index).alias("index"), lit(value).cast("double").alias("value")
        )

    entries = [
        make_entry(0, 1.0),
        *(make_entry(index, col(name)) for index, name in enumerate(scalars, start=1)),
    ]
    indexed_categories = list(enumerate(categories, start=len(entries)))
    for name in dict.fromkeys(feature for feature, _ in categories):
        rows = [
            (category, index)
            for index, (feature, category) in indexed_categories
            if feature == name
        ]
        vocabulary = local_frame(
            profiles.sparkSession, rows, f"`{name}` string, `_index_{name}` int"
        )
        profiles = profiles.join(vocabulary, name, "left")
        entries.append(make_entry(col(f"_index_{name}"), 1.0))
    valid_entries = F.filter(
        array(*entries),
        lambda entry: entry["index"].isNotNull() & is_finite(entry["value"]),
    )
    return profiles.select("_rows", "_positives", valid_entries.alias("entries"))


def _evaluate_objective(
    encoded: DataFrame, n_rows: int, penalty: float, coupled: int, weights: np.ndarray
) -> _NewtonState:
    """Evaluate the objective at `weights` in one pass over the data, then solve for the Newton step."""
    i, j, loss, slope, curvature = _derivative_sums(encoded, weights, coupled)
    ridge = np.full(len(weights), 2 * penalty)
    ridge[0] = 0.0

    # Every example has the intercept entry (0, 1.0), so the terms with i = 0 sum over all examples.
    objective = loss[j == 0].sum() / n_rows + ridge @ weights**2 / 2
    gradient = (
        np.bincount(j[i == 0], slope[i == 0], len(weights)) / n_rows + ridge * weights
    )
    diagonal = np.bincount(j[i == j], curvature[i == j], len(weights)) / n_rows + ridge

    scale = np.sqrt(np.maximum(diagonal, np.finfo(float).tiny))
    hessian = np.eye(min(coupled, len(weights)))
    off_diagonal = (i < j) & (j < coupled)
    row, column = i[off_diagonal], j[off_diagonal]
    hessian[row, column] = hessian[column, row] = (
        curvature[off_diagonal] / n_rows / scale[row] / scale[column]
    )
    inverse = np.linalg.pinv(hessian, hermitian=True)

    def block_matvec(block: np.ndarray, vector: np.ndarray) -> np.ndarray:
        return np.concatenate([block @ vector[:coupled], vector[coupled:]])

    def hessian_matvec(vector: np.ndarray) -> np.ndarray:
        local_product = scale * block_matvec(hessian, scale * vector)
        return (
            local_product
            + _remaining_hessian_product(encoded, weights, coupled, vector) / n_rows
        )

    step = _conjugate_gradients(
        hessian_matvec,
        lambda residual: block_matvec(inverse, residual / scale) / scale,
        -gradient,
    )
    expected_gain = float(-gradient @ step / 2)
    # A single outlier can dominate the curvature and make the expected gain misleadingly small. The L2 penalty
    # has constant curvature, so use it to bound the remaining improvement.
    possible_gain = expected_gain + float(gradient[1:] @ gradient[1:]) / (4 * penalty)
    return _NewtonState(weights, float(objective), step, expected_gain, possible_gain)


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray],
    precondition: Callable[[np.ndarray], np.ndarray],
    target: np.ndarray,
) -> np.ndarray:
    """Solve matvec(x) = target. Every iterate is a descent direction, so an inexact solve only costs an extra pass."""
    solution = np.zeros(len(target))
    residual = target
    direction = precondition(target)
    sq_norm = initial_sq_norm = residual @ direction
    for _ in range(_MAX_CONJUGATE_STEPS):
        if sq_norm <= _RESIDUAL_SHARE * initial_sq_norm:
            break
        product = matvec(direction)
        step_size = sq_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        preconditioned = precondition(residual)
        direction = preconditioned + (residual @ preconditioned) / sq_norm * direction
        sq_norm = residual @ preconditioned
    return solution


def _remaining_hessian_product(
    encoded: DataFrame, weights: np.ndarray, coupled: int, vector: np.ndarray
) -> np.ndarray:
    """Multiply `vector` by the entries of the summed Hessian that `_derivative_sums` omits, if any."""
    if len(weights) <= coupled:
        return np.zeros(len(weights))
    i = col("i")
    j = col("j")
    vector_literal = nested_literal(vector.tolist(), "array<double>")
    omitted_pairs = _entry_pairs(encoded, weights).filter(
        (i != j) & (greatest(i, j) >= coupled)
    )
    sums = omitted_pairs.groupBy(i).agg(
        F.sum(col("curvature") * col("x_i") * col("x_j") * vector_literal[j])
    )
    return np.bincount(
        *(column.to_numpy() for column in sums.toArrow().columns), len(weights)
    )


def _entry_pairs(encoded: DataFrame, weights: np.ndarray) -> DataFrame:
    """Explode each profile into one row per entry pair (i, x_i), (j, x_j), with its loss, slope and curvature."""
    weights_literal = nested_literal(weights.tolist(), "array<double>")
    dot = aggregate(
        "entries",
        lit(0.0),
        lambda acc, entry: acc + weights_literal[entry["index"]] * entry["value"],
    )
    n_rows = col("_rows")
    n_positives = col("_positives")
    margin = col("margin")
    n_negatives = n_rows - n_positives
    linear_loss = when(margin > 0, n_negatives * margin).otherwise(
        -n_positives * margin
    )
    per_profile = encoded.withColumn("margin", dot).select(
        "entries",
        (linear_loss + n_rows * log1p(exp(-F.abs(margin)))).alias("loss"),
        (n_negatives * sigmoid(margin) - n_positives * sigmoid(-margin)).alias("slope"),
        (n_rows * sigmoid(margin) * sigmoid(-margin)).alias("curvature"),
    )
    exploded = per_profile.select("*", inline("entries").alias("i", "x_i"))
    return exploded.select("*", inline("entries").alias("j", "x_j"))


def _derivative_sums(
    encoded: DataFrame, weights: np.ndarray, coupled: int
) -> list[np.ndarray]:
    """Sum loss, slope and curvature per pair of weight indices i <= j.

    The result has at most coupled^2 / 2 + 2 * len(weights) rows, regardless of the input size.
    """
    i, j = col("i"), col("j")
    sums = (
        _entry_pairs(encoded, weights)
        .filter((i == 0) | (i == j) | ((i < j) & (j < coupled)))
        .groupBy(i, j)
        .agg(
            F.sum("loss"),
            F.sum(col("slope") * col("x_j")),
            F.sum(col("curvature") * col("x_i") * col("x_j")),
        )
    )
    return [column.to_numpy() for column in sums.toArrow().columns]


def _minimise(
    evaluate: Callable[[np.ndarray], _NewtonState],
    start: np.ndarray,
    tolerance: float,
    max_passes: int,
) -> tuple[_NewtonState, int]:
    """Run Newton's method with backtracking line search, halving the step until it gives a sufficient decrease."""
    best, passes, step_size = evaluate(start), 1, 1.0
    while best.possible_gain > tolerance * best.objective and passes < max_passes:
        trial = evaluate(best.weights + step_size * best.step)
        passes += 1
        if (
            best.objective * (1 + _SUMMATION_NOISE) - trial.objective
            >= 0.2 * step_size * best.expected_gain
        ):
            best, step_size = trial, 1.0
        else:
            step_size /= 2
    return best, passes


def _decode_model(
    vector: np.ndarray,
    features: Features,
    scalars: Sequence[str],
    categories: Sequence[tuple[str, str]],
) -> LinearModel:
    intercept, *coefficients = vector.tolist()
    weights = {name: {} for name in features} | dict(
        zip(scalars, coefficients, strict=False)
    )
    for (feature, category), weight in zip(
        categories, coefficients[len(scalars) :], strict=True
    ):
        weights[feature][category] = weight
    return LinearModel(intercept, weights)
