"""Score rows with one or more model versions and add metadata for the prediction log."""

from collections import defaultdict
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from scoreloom.functions.json_values import nested_literal
from scoreloom.functions.labels import nan_to_null, predicted_label
from scoreloom.models import Deployment, LinearModel, Model, ModelVersion
from scoreloom.models.versions import VERSION_COLUMNS
from scoreloom.operators.dedup import deduplicate_by_key
from scoreloom.operators.frames import local_frame, union_all
from scoreloom.schemas import entity_id, is_integer_order_column, require_columns


def model_inputs(df: DataFrame, excluded: Collection[str]) -> list[str]:
    """Return the column names available as model inputs, omitting those in `excluded`."""
    return [name for name in df.columns if name not in excluded]


def score_table(
    df: DataFrame, version: ModelVersion, excluded: Collection[str] = ()
) -> DataFrame:
    """Add model_id, model_version_id and score to every row. Fail if the model requires an excluded column."""
    inputs_df = df.select(model_inputs(df, excluded))
    require_columns(
        inputs_df, version.model.features, "the input without its excluded fields"
    )
    return df.withColumns(
        {
            "model_id": lit(version.model_id),
            "model_version_id": lit(version.model_version_id),
            "score": version.model.score(),
        }
    )


def predict_entities(
    df: DataFrame,
    model: Model,
    entity_column: str,
    order_column: str | None,
    by: Sequence[str] = (),
    detailed: bool = False,
) -> DataFrame:
    """Return one prediction per entity and `by` group, using the row with the lowest `order_column`.

    An integer order column may have ties only between duplicate rows. If timestamps tie or there is no order
    column, the highest-scoring row is used. Rows with a null entity or order value are dropped.

    Output columns are `by`, entity_id, input_id (for an integer order column), score and y_pred. `detailed` adds
    input_time (for any other order column), n_dropped (rows removed by deduplication) and the features.
    """
    require_columns(df, [entity_column, *model.features], "the scoring input")
    has_integer_order = is_integer_order_column(df, order_column, "the scoring input")
    keys = [*by, "entity_id"]
    order_exprs = {
        "input_id": lit(None).cast("bigint"),
        "input_time": lit(None).cast("timestamp_ntz"),
    }
    valid_df = df.dropna(subset=[entity_column, order_column or entity_column]).select(
        *by,
        entity_id(df, entity_column, "the scoring input"),
        (col(order_column) if order_column else order_exprs["input_time"]).alias(
            "_order"
        ),
        *model.features,
    )
    output_features = model.features if detailed else ()
    if not has_integer_order:
        score = nan_to_null(col("score"))
        sort_key = struct(
            "_order", score.isNull(), -score, "score", *output_features
        ).alias("_rank")
        ranked_df = valid_df.withColumn("score", model.score()).select(*keys, sort_key)
        deduped_df = deduplicate_by_key(ranked_df, keys, "_rank", "_rows").select(
            *keys, "_rank.*", "_rows"
        )
    elif isinstance(model, LinearModel) and not detailed:
        # Score before deduplicating: linear scoring is cheaper than shuffling the features, unlike a Python UDF.
        deduped_df = deduplicate_by_key(
            valid_df.select(*keys, "_order", model.score().alias("score")),
            keys,
            "_order",
        )
    else:
        deduped_df = deduplicate_by_key(valid_df, keys, "_order", "_rows").withColumn(
            "score", model.score()
        )
    order_exprs |= (
        {"input_id": col("_order").cast("bigint")}
        if has_integer_order
        else {"input_time": col("_order")}
    )
    detail_columns = (
        ["input_time", (col("_rows") - 1).alias("n_dropped"), *output_features]
        if detailed
        else []
    )
    label = predicted_label(col("score")).alias("y_pred")
    return deduped_df.withColumns(order_exprs).select(
        *keys, "input_id", "score", label, *detail_columns
    )


def add_prediction_metadata(
    predictions_df: DataFrame, deployment: Deployment, execution_time: Column
) -> DataFrame:
    """Add the execution time, validity window, prediction type and model version columns."""
    settings = deployment.settings
    return predictions_df.withColumns(
        {
            "prediction_execution_date": execution_time,
            "prediction_window_sec": lit(settings.prediction_window_sec).cast("bigint"),
            "prediction_type": lit(settings.prediction_type),
            **{name: lit(value) for name, value in deployment.version.identity.items()},
        }
    )


def score_with_versions(df: DataFrame, versions: Sequence[ModelVersion]) -> DataFrame:
    """Return one row per input row and model version, with the version columns and score added.

    All linear versions with the same parameter schema are scored in one pass with a single expression.
    """
    linear_by_schema: dict[str, list[ModelVersion]] = defaultdict(list)
    scored_dfs = []
    for version in versions:
        if isinstance(version.model, LinearModel):
            linear_by_schema[version.model.sql_type].append(version)
        else:
            version_columns = {
                name: lit(value) for name, value in version.identity.items()
            }
            scored_dfs.append(
                df.withColumns(version_columns | {"score": version.model.score()})
            )
    scored_dfs += [
        _score_with_weights(df, version_group)
        for version_group in linear_by_schema.values()
    ]
    if scored_dfs:
        return union_all(scored_dfs)
    null_columns = dict.fromkeys(VERSION_COLUMNS, lit(None).cast("string"))
    return df.filter(lit(False)).withColumns(
        null_columns | {"score": lit(None).cast("double")}
    )


def _score_with_weights(df: DataFrame, versions: Sequence[ModelVersion]) -> DataFrame:
    template_model = versions[0].model
    version_fields = ", ".join(f"{name}: string" for name in VERSION_COLUMNS)
    weights = nested_literal(
        [
            version.identity | {"_parameters": version.model.sql_value}
            for version in versions
        ],
        f"array<struct<{version_fields}, _parameters: {template_model.sql_type}>>",
    )
    exploded_df = df.select("*", inline(weights))
    return exploded_df.withColumn(
        "score", template_model.score(col("_parameters"))
    ).drop("_parameters")


def compare_shadow_predictions(
    df: DataFrame, version_pairs: Sequence[tuple[ModelVersion, ModelVersion]]
) -> DataFrame:
    """Compare the predictions of each (default, candidate) version pair on the input rows.

    Return one row per pair with the number of labels that flip from 0 to 1 (n_gained) and from 1 to 0 (n_lost),
    and the mean absolute score change, which is null for empty input.
    """
    pairs_df = local_frame(
        df.sparkSession,
        [
            (old.model_name, old.model_version_id, new.model_version_id)
            for old, new in version_pairs
        ],
        "model_name string, default_version_id string, candidate_version_id string",
    )
    score_pairs = array(
        *(
            struct(lit(old.model_name), old.model.score(), new.model.score())
            for old, new in version_pairs
        )
    ).cast("array<struct<model_name: string, before: double, after: double>>")
    # Group by the features of all versions so that each distinct feature vector is scored only once.
    features = sorted(
        {
            name
            for pair in version_pairs
            for version in pair
            for name in version.model.features
        }
    )
    vector_counts = df.groupBy(*features).agg(count("*").alias("n"))
    n = col("n")
    default_score = col("before")
    candidate_score = col("after")
    label_change = predicted_label(candidate_score) - predicted_label(default_score)
    changes_df = (
        vector_counts.select(n, inline(score_pairs))
        .groupBy("model_name")
        .agg(
            F.sum(n).alias("n_rows"),
            F.sum(when(label_change > 0, n)).alias("n_gained"),
            F.sum(when(label_change < 0, n)).alias("n_lost"),
            try_divide(
                F.sum(n * F.abs(candidate_score - default_score)), F.sum(n)
            ).alias("mean_score_change"),
        )
    )
    return pairs_df.join(changes_df, "model_name", "left").fillna(
        0, ["n_rows", "n_gained", "n_lost"]
    )
