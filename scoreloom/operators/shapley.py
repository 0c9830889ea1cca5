"""Per-row feature attributions, measuring how much each feature contributes to a model's output.

Each attribution method adds one `attr_<feature>` column per model feature.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations
from math import comb
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, col, lit, struct, to_json, xxhash64

from scoreloom.errors import ModelError
from scoreloom.functions.labels import sigmoid
from scoreloom.models import LinearModel, Model, Predictor, PythonModel

DEFAULT_PATHS = 10
MAX_EXACT_FEATURES = 8


def attribution_column(feature: str) -> str:
    return f"attr_{feature}"


def linear_attributions(
    df: DataFrame, model: LinearModel, background_df: DataFrame
) -> DataFrame:
    """Attribute the difference between each row's margin and the mean background margin to the features.

    The margin is additive, so these are its Shapley values. Also adds margin and base_margin.
    """
    terms = model.terms()
    means = background_df.agg(
        *(avg(term).alias(name) for name, term in terms.items())
    ).first()
    baselines = {name: means[name] or 0.0 for name in terms}
    return df.withColumns(
        {
            "margin": model.margin(),
            "base_margin": lit(sum(baselines.values(), float(model.intercept))),
            **{
                attribution_column(name): term - baselines[name]
                for name, term in terms.items()
            },
        }
    )


def exact_shapley(df: DataFrame, model: LinearModel) -> DataFrame:
    """Compute exact Shapley values of the score, treating absent features as null. Also adds score and base_score.

    Each of the 2^d feature subsets is scored once in the JVM, so this is only practical with few features.
    """
    features = model.features
    if len(features) > MAX_EXACT_FEATURES:
        raise ModelError(
            f"exact values for {len(features)} features are too costly; use sampled_shapley"
        )
    subsets = [
        frozenset(names)
        for size in range(len(features) + 1)
        for names in combinations(features, size)
    ]
    term_columns = {name: f"_term_{name}" for name in features}
    score_columns = {subset: f"_worth_{index}" for index, subset in enumerate(subsets)}

    def subset_score(subset: frozenset[str]) -> Column:
        return sigmoid(
            sum(
                (col(term_columns[name]) for name in features if name in subset),
                lit(model.intercept),
            )
        )

    def shapley_value(name: str) -> Column:
        return sum(
            (col(score_columns[subset | {name}]) - col(score_columns[subset]))
            / (len(features) * comb(len(features) - 1, len(subset)))
            for subset in subsets
            if name not in subset
        )

    return (
        df.withColumns(
            {term_columns[name]: value for name, value in model.terms().items()}
        )
        .withColumns(
            {score_columns[subset]: subset_score(subset) for subset in subsets}
        )
        .select(
            *df.columns,
            col(score_columns[subsets[-1]]).alias("score"),
            col(score_columns[subsets[0]]).alias("base_score"),
            *(shapley_value(name).alias(attribution_column(name)) for name in features),
        )
    )


def sampled_shapley(
    df: DataFrame,
    model: Model,
    seed_columns: Sequence[str],
    paths: int = DEFAULT_PATHS,
    baseline: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Estimate Shapley values for any model by permutation sampling (Strumbelj and Kononenko, 2014).

    Absent features take their `baseline` value, null by default. Each row's permutations depend only on its
    `seed_columns`, so results are deterministic across retries and repartitioning. Also sets score and
    base_score; the attributions sum exactly to their difference.
    """
    if paths < 1:
        raise ValueError("paths must be at least 1")
    python_model = model.as_python()
    features = model.features
    output_names = ["score", "base_score", *map(attribution_column, features)]

    @arrow_udf(", ".join(f"`{name}` double" for name in output_names))
    def explain(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        predictor = python_model.load()
        for rows, seeds in batches:
            perms = random_permutations(seeds.to_numpy(), paths, len(features))
            scores = _score_coalitions(
                pa.Table.from_struct_array(rows),
                perms,
                python_model,
                predictor,
                baseline or {},
            )
            contributions = np.take_along_axis(
                np.diff(scores, axis=2), perms.argsort(axis=2), axis=2
            )
            columns = [scores[:, 0, -1], scores[:, 0, 0], *contributions.mean(axis=1).T]
            yield pa.StructArray.from_arrays(
                [pa.array(column) for column in columns], output_names
            )

    explained_df = df.withColumn(
        "_shapley", explain(struct(*features), xxhash64(*seed_columns))
    )
    return explained_df.withColumns(
        {name: col("_shapley")[name] for name in output_names}
    ).drop("_shapley")


def explanation_json(features: Sequence[str], paths: int = DEFAULT_PATHS) -> Column:
    """Serialize the attribution columns to the JSON format stored in the prediction log."""
    attributions = struct(
        *(col(attribution_column(name)).alias(name) for name in features)
    )
    return to_json(
        struct(attributions.alias("attributions"), lit(paths).alias("paths"))
    )


def random_permutations(seeds: np.ndarray, paths: int, n_features: int) -> np.ndarray:
    """Generate `paths` uniformly random feature permutations per seed, as an array indexed by [row, path, step].

    Antithetic sampling pairs each permutation with its reverse so that their errors largely cancel
    (Mitchell et al., 2022).
    """
    seed_offsets = np.arange((paths + 1) // 2 * n_features, dtype=np.uint64)
    sort_keys = pd.util.hash_array(
        (seeds.view(np.uint64)[:, None] + seed_offsets).ravel()
    )
    forward = sort_keys.reshape(len(seeds), -1, n_features).argsort(axis=2)
    return np.concatenate([forward, forward[:, :, ::-1]], axis=1)[:, :paths]


def _score_coalitions(
    rows: pa.Table,
    perms: np.ndarray,
    model: PythonModel,
    predictor: Predictor,
    baseline: Mapping[str, Any],
) -> np.ndarray:
    """Score every prefix of each permutation, including the empty one, as an array indexed by [row, path, size].

    Many masked inputs are duplicates, both within and across rows. Each is fingerprinted by summing one 64-bit
    hash per present value, and the predictor scores each distinct fingerprint only once.
    """
    codes = [
        pc.dictionary_encode(column, "encode").combine_chunks().indices
        for column in rows.columns
    ]
    value_ids = np.column_stack(codes).astype(np.uint64) * len(codes) + np.arange(
        1, len(codes) + 1, dtype=np.uint64
    )
    hashes = pd.util.hash_array(value_ids.ravel()).reshape(len(value_ids), 1, -1)
    fingerprints = np.pad(
        np.take_along_axis(hashes, perms, axis=2).cumsum(axis=2),
        [(0, 0), (0, 0), (1, 0)],
    )

    inverse_indices, unique_fingerprints = pd.factorize(fingerprints.ravel())
    unique_indices = np.empty(len(unique_fingerprints), dtype=np.intp)
    unique_indices[inverse_indices] = np.arange(len(inverse_indices))

    scores = np.empty(len(unique_fingerprints))
    for start in range(0, len(unique_fingerprints), len(value_ids)):
        row, path, coalition_size = np.unravel_index(
            unique_indices[start : start + len(value_ids)], fingerprints.shape
        )
        is_present = perms[row, path].argsort(axis=1) < coalition_size[:, None]
        masked_columns = {
            name: pc.if_else(
                is_present[:, index],
                column.take(row),
                pa.scalar(baseline.get(name), column.type),
            )
            for index, (name, column) in enumerate(
                zip(rows.column_names, rows.columns, strict=True)
            )
        }
        scores[start : start + len(row)] = model.predict_in_chunks(
            predictor, pa.table(masked_columns)
        )
    return scores[inverse_indices].reshape(fingerprints.shape)
