import math
import random

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, pmod, when

from scoreloom.errors import SingleClassError, SchemaError
from scoreloom.features import Features
from scoreloom.models import LinearModel, PythonModel
from scoreloom.operators import fitting
from scoreloom.operators.fitting import fit_logistic, train_logistic
from scoreloom.operators.frames import local_frame
from scoreloom.operators.scoring import (
    predict_entities,
    score_table,
    score_with_versions,
)
from scoreloom.operators.shapley import random_permutations, sampled_shapley
from tests.helpers import (
    assert_same_rows,
    make_deployment,
    collect_sorted_rows,
    session_settings,
)

FEATURES = Features({"colour": "string", "new": "boolean", "size": "double"})
MODEL = LinearModel(-1.0, {"colour": {"red": 0.5, "": -2.0}, "new": 1.0, "size": -0.3})


@pytest.fixture(scope="module")
def items(spark):
    rng = random.Random(5)
    colours = ["red", "red", "Red", "", None, *map(str, range(12))]
    rows = [
        (
            n,
            rng.choice(colours),
            rng.choice([True, False, None]),
            rng.choice([None, math.nan, 0.0, 1.0, 2.5, 9.0]),
        )
        for n in range(1_200)
    ]
    return local_frame(
        spark, rows, "id bigint, colour string, new boolean, size double"
    )


@pytest.mark.parametrize("chunk_rows", [1, 500, 10_000])
def test_python_and_spark_scores_match_at_any_chunk_size(items, chunk_rows):
    python_score = PythonModel.of(MODEL.predict, FEATURES, chunk_rows).score()
    assert_same_rows(
        collect_sorted_rows(items.select("id", python_score)),
        collect_sorted_rows(items.select("id", MODEL.score())),
    )


def test_weight_lookup_handles_high_cardinality_feature(spark):
    model = LinearModel(
        0.0, {"word": {f"é😀{number}": float(number) for number in range(5_000)}}
    )
    words_df = spark.range(6_000).withColumn(
        "word", concat(lit("é😀"), col("id").cast("string"))
    )
    assert words_df.filter(
        model.margin() != when(col("id") < 5_000, col("id")).otherwise(0)
    ).isEmpty()


def test_predictor_receives_ordered_features_in_chunks_of_at_most_500_rows(items):
    def predict_chunk_size(pdf):
        return [len(pdf) if list(pdf.columns) == ["size", "colour"] else -1] * len(pdf)

    sizes_df = items.coalesce(1).select(
        PythonModel.of(predict_chunk_size, ["size", "colour"]).score()
    )
    assert set(collect_sorted_rows(sizes_df)) == {(500.0,), (200.0,)}


def test_score_count_mismatch_fails_job(items):
    with pytest.raises(PythonException, match="returned 1 scores for"):
        items.select(PythonModel.of(lambda pdf: [0.5], FEATURES).score()).collect()


def test_model_cannot_use_excluded_column(items):
    with pytest.raises(SchemaError, match="colour"):
        score_table(items, make_deployment(MODEL).version, excluded=["colour"])


@pytest.mark.parametrize("model", [MODEL, MODEL.as_python()], ids=["linear", "python"])
def test_scores_first_row_per_entity(spark, model):
    rows = [
        (7, 2, "red", True, 0.0),
        (7, 1, None, None, 9.0),
        (7, 1, None, None, 9.0),
        (None, 0, "red", True, 0.0),
    ]
    df = local_frame(
        spark, rows, "owner int, arrival int, colour string, new boolean, size double"
    )
    predictions_df = predict_entities(df, model, "owner", "arrival")
    assert_same_rows(
        collect_sorted_rows(predictions_df), [("7", 1, 1 / (1 + math.exp(3.7)), 0.0)]
    )
    with pytest.raises(SchemaError, match="integer or text"):
        predict_entities(df, model, "size", "arrival")


def test_versions_with_mixed_model_types_are_scored_together(items):
    models = {
        "a": MODEL,
        "b": LinearModel(0.0, {"size": 1.0}),
        "c": MODEL.as_python(),
        "d": MODEL,
    }
    scored_df = score_with_versions(
        items, [make_deployment(model, name).version for name, model in models.items()]
    )
    expected = [
        (name, *row)
        for name, model in models.items()
        for row in collect_sorted_rows(items.select("id", model.score()))
    ]
    assert_same_rows(
        collect_sorted_rows(scored_df, "model_name", "id", "score"), expected
    )


def test_sampled_shapley_does_not_depend_on_partitions_or_batches(spark, items):
    expected = collect_sorted_rows(sampled_shapley(items, MODEL, ["id"], paths=3))
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_same_rows(
            collect_sorted_rows(
                sampled_shapley(items.repartition(3), MODEL, ["id"], paths=3)
            ),
            expected,
        )


def test_additive_model_attributions_are_exact_relative_to_baseline(spark):
    names = [f"x{index}" for index in range(70)]
    df = spark.range(40).select(
        "id", *((col("id") * index).alias(name) for index, name in enumerate(names))
    )
    model = PythonModel.of(lambda pdf: pdf.to_numpy(dtype=float).sum(axis=1), names)
    for row in sampled_shapley(
        df, model, ["id"], baseline=dict.fromkeys(names, 1)
    ).collect():
        assert [row[f"attr_{name}"] for name in names] == [
            row[name] - 1 for name in names
        ]
        assert row.base_score == len(names)


def test_feature_permutations_are_uniformly_distributed():
    permutations = random_permutations(np.arange(6_000) * 1_000, paths=4, n_features=4)
    _, counts = np.unique(permutations.reshape(-1, 4), axis=0, return_counts=True)
    assert counts == pytest.approx([1_000] * 24, rel=0.12)


@pytest.fixture(scope="module")
def examples(items):
    return items.withColumn(
        "y", (pmod(F.hash("id"), lit(100)) / 100 < MODEL.score()).cast("double")
    )


def test_diagonal_hessian_for_rare_categories_reaches_same_optimum(examples):
    full_fit = fit_logistic(examples, FEATURES, "y")
    approx_fit = fit_logistic(
        examples, FEATURES, "y", coupled_weights=12, tolerance=1e-6
    )
    assert full_fit.converged and approx_fit.converged
    assert approx_fit.objective == pytest.approx(full_fit.objective, rel=1e-4)
    assert approx_fit.passes <= full_fit.passes + 1


def test_fit_warns_and_converges_when_category_limit_is_exceeded(examples, monkeypatch):
    monkeypatch.setattr(fitting, "MAX_CATEGORIES", 4)
    fit = fit_logistic(examples, FEATURES, "y")
    assert (
        fit.converged
        and len(fit.model.weights["colour"]) == 4
        and "red" in fit.model.weights["colour"]
    )
    assert fit.warnings == [
        "the 11 rarest categories do not fit in a model and weigh 0"
    ]


def test_outlier_does_not_cause_premature_convergence(spark):
    rows = [
        (float(size), float(size + noise > 4))
        for size in range(8)
        for noise in range(3)
    ]

    def fit_size_weight(outlier):
        train_df = local_frame(spark, [*rows, (outlier, 1.0)], "size double, y double")
        return fit_logistic(train_df, Features({"size": "double"}), "y").model.weights[
            "size"
        ]

    assert fit_size_weight(1e9) == pytest.approx(fit_size_weight(50.0), rel=1e-3)


def test_fit_reports_non_convergence(examples, caplog):
    assert not fit_logistic(examples, FEATURES, "y", max_passes=1).converged
    assert "did not converge" in caplog.text


def test_single_class_fit_raises_and_training_falls_back_to_constant_model(items):
    single_class_df = items.limit(8).withColumn("y", lit(0.0))
    with pytest.raises(SingleClassError):
        fit_logistic(single_class_df, FEATURES, "y")
    assert train_logistic(single_class_df, FEATURES, "y") == LinearModel.constant(
        math.log(1 / 9), FEATURES
    )
