"""Join logged predictions to the ground truth of an evaluation window.

`ground_truth` normalises the input to the columns entity_id, outcome_id (arrival order) and y_actual.
An entity's ground truth for a window is the label of its first outcome in that window.
"""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    inline,
    lit,
    min_by,
    struct,
    transform,
    when,
)

from scoreloom.errors import EmptySelectionError
from scoreloom.functions.json_values import nested_literal
from scoreloom.functions.labels import nan_to_null, fill_missing_labels
from scoreloom.functions.times import timestamp_literal, add_seconds
from scoreloom.operators.dedup import deduplicate_by_key
from scoreloom.operators.joins import salted_lookup_join
from scoreloom.schemas import (
    EXECUTION,
    EXPIRY,
    entity_id,
    is_integer_order_column,
    require_columns,
)
from scoreloom.windows import DateWindow

EVALUATED_COLUMNS = (
    "y_pred",
    "entity_id",
    EXECUTION,
    "model_id",
    "model_version_id",
    "model_name",
)


def expiry(log: DataFrame) -> Column:
    """Return each prediction's expiry time, preferring the stored column because it supports predicate pushdown."""
    if EXPIRY in log.columns:
        return col(EXPIRY)
    return add_seconds(col(EXECUTION), col("prediction_window_sec"))


def filter_by_window(log: DataFrame, window: DateWindow) -> DataFrame:
    """Keep predictions whose entire validity period lies between 00:00 on the window's first and last days."""
    start = timestamp_literal(window.min_date)
    end = timestamp_literal(window.max_date)
    # Implied by the expiry predicate, but unlike a computed expiry it can be pushed down to the Parquet scan.
    pushdown_filter = (col(EXECUTION) <= end) | (col("prediction_window_sec") < 0)
    return log.filter(
        (col(EXECUTION) >= start) & pushdown_filter & (expiry(log) <= end)
    )


def filter_by_model_windows(
    log: DataFrame, windows: Mapping[str, DateWindow]
) -> DataFrame:
    """Like `filter_by_window`, with one window per model name. Other models are excluded."""
    if not windows:
        return log.filter(lit(False))
    bounds = nested_literal(
        {
            name: {"start": window.min_date, "end": window.max_date}
            for name, window in windows.items()
        },
        "map<string, struct<start: timestamp_ntz, end: timestamp_ntz>>",
    )[col("model_name")]
    candidates = filter_by_window(log, DateWindow.covering(windows.values()))
    return candidates.filter(
        col("model_name").isin(*windows)
        & (col(EXECUTION) >= bounds["start"])
        & (expiry(log) <= bounds["end"])
    )


def select_predictions(
    log: DataFrame, model_name: str, window: DateWindow
) -> DataFrame:
    """Select a model's predictions for evaluation. Raise if there are none, which indicates a wrong name or date."""
    selected = filter_by_model_windows(log, {model_name: window})
    if selected.isEmpty():
        raise EmptySelectionError(
            f"{model_name} has no predictions within {' to '.join(window.bounds())}"
        )
    return selected.select(*EVALUATED_COLUMNS)


def ground_truth(
    frame: DataFrame, entity_column: str, order_column: str | None, *extra_columns: str
) -> DataFrame:
    """Validate user-supplied ground truth and normalise it to the standard schema, plus `extra_columns`.

    Without an integer order column, outcome_id is a struct that sorts by time, if any, then by label descending.
    """
    require_columns(
        frame,
        [entity_column, order_column or entity_column, "y_actual", *extra_columns],
        "the ground truth",
    )
    label = col("y_actual").cast("double")
    tie_break = [
        (-fill_missing_labels(label)).alias("falling_label"),
        label.alias("label"),
    ]
    if is_integer_order_column(frame, order_column, "the ground truth"):
        sort_key = col(order_column).cast("bigint")
    elif order_column:
        sort_key = when(
            col(order_column).isNotNull(),
            struct(col(order_column).alias("time"), *tie_break),
        )
    else:
        sort_key = struct(*tie_break)
    return frame.select(
        entity_id(frame, entity_column, "the ground truth"),
        sort_key.alias("outcome_id"),
        label,
        *extra_columns,
    )


def deduplicate_truth(truth: DataFrame) -> DataFrame:
    """Keep each entity's first outcome and count its other rows in n_dropped. Rows with a null ID are excluded."""
    non_null_truth = truth.select("entity_id", "outcome_id", "y_actual").dropna(
        subset="entity_id"
    )
    deduplicated = deduplicate_by_key(
        non_null_truth, ["entity_id"], "outcome_id", count_as="n_rows"
    )
    return deduplicated.select(
        "entity_id", "outcome_id", "y_actual", (col("n_rows") - 1).alias("n_dropped")
    )


def match_truth(predictions: DataFrame, truth: DataFrame) -> DataFrame:
    """Join predictions with a non-null ID to their entity's label as y_actual, defaulting to 0 if it is missing.

    The `labelled` column distinguishes real labels from defaults. The join never adds or duplicates rows.
    """
    labels = deduplicate_truth(truth).select(
        "entity_id", col("y_actual").alias("_truth")
    )
    return _with_truth(
        salted_lookup_join(_drop_null_ids(predictions), labels, ["entity_id"]),
        col("_truth"),
    ).drop("_truth")


def first_labels_by_condition(
    truth: DataFrame, conditions: Iterable[Column], *aggregates: Column
) -> DataFrame:
    """Per entity_id (including null), return the first label for each condition in `_truths`, plus any `aggregates`."""
    first_labels = (
        min_by("y_actual", when(condition, col("outcome_id")))
        for condition in conditions
    )
    return truth.groupBy("entity_id").agg(
        array(*first_labels).cast("array<double>").alias("_truths"), *aggregates
    )


def match_truth_by_model(
    predictions: DataFrame, entity_labels: DataFrame, positions: Mapping[str, int]
) -> DataFrame:
    """Like `match_truth`, using the label at each model's position in `first_labels_by_condition`. Null IDs are kept."""
    position = nested_literal(positions, "map<string, int>")[col("model_name")]
    joined = salted_lookup_join(
        predictions, entity_labels.select("entity_id", "_truths"), ["entity_id"]
    )
    return _with_truth(joined, get("_truths", position)).drop("_truths")


def match_truth_by_window(
    log: DataFrame, truth: DataFrame, windows: Sequence[DateWindow]
) -> DataFrame:
    """Join predictions to labels for multiple windows, identified by base_date. `truth` must have outcome_date.

    Each side is shuffled once. Predictions are exploded into their windows only after the join.
    """
    truth = truth.filter(_outcome_in_window(DateWindow.covering(windows)))
    entity_labels = first_labels_by_condition(truth, map(_outcome_in_window, windows))
    joined = _join_per_window(log, entity_labels, windows, "left")
    return _with_truth(joined, get("_truths", "_window")).drop("_truths", "_window")


def label_corrections(
    log: DataFrame, truth: DataFrame, windows: Sequence[DateWindow], run_time: time
) -> DataFrame:
    """Find labels changed by late-arriving outcomes, for evaluations run at `run_time` on each window's last day.

    `truth` must have outcome_date and received_at. y_before uses only the outcomes received before the run;
    y_after uses all of them.
    """
    received_before_run = [
        _outcome_in_window(window)
        & (
            col("received_at")
            < timestamp_literal(datetime.combine(window.max_date, run_time))
        )
        for window in windows
    ]
    truth = truth.filter(_outcome_in_window(DateWindow.covering(windows)))
    labels = transform("_truths", fill_missing_labels)
    changed = (
        first_labels_by_condition(
            truth,
            received_before_run + [_outcome_in_window(window) for window in windows],
        )
        .select(
            "entity_id",
            F.slice(labels, 1, len(windows)).alias("_before"),
            F.slice(labels, len(windows) + 1, len(windows)).alias("_after"),
        )
        .filter(col("_before") != col("_after"))
    )
    before = get("_before", "_window")
    after = get("_after", "_window")
    return (
        _join_per_window(log, changed, windows, "inner")
        .filter(before != after)
        .select(
            "base_date",
            "entity_id",
            EXECUTION,
            "model_name",
            before.alias("y_before"),
            after.alias("y_after"),
        )
        .distinct()
    )


def latest_valid_predictions(log: DataFrame, as_of: datetime) -> DataFrame:
    """Return the latest prediction valid at `as_of` per model and entity, ignoring null and NaN predictions.

    Ties are broken by the latest expiry, then by the greatest label.
    """
    as_of_literal = timestamp_literal(as_of)
    valid = _drop_null_ids(log).filter(
        (col(EXECUTION) <= as_of_literal)
        & (expiry(log) >= as_of_literal)
        & nan_to_null(col("y_pred")).isNotNull()
    )
    latest = F.max(struct(EXECUTION, expiry(log).alias(EXPIRY), "y_pred")).alias(
        "newest"
    )
    deduplicated = valid.groupBy("entity_id", "model_name").agg(latest)
    return deduplicated.select(
        "model_name",
        "entity_id",
        "newest.y_pred",
        f"newest.{EXECUTION}",
        f"newest.{EXPIRY}",
    )


def _drop_null_ids(frame: DataFrame) -> DataFrame:
    return frame.filter(col("entity_id").isNotNull())


def _with_truth(frame: DataFrame, label: Column) -> DataFrame:
    return frame.withColumns(
        {
            "y_actual": fill_missing_labels(label),
            "labelled": nan_to_null(label).isNotNull(),
        }
    )


def _outcome_in_window(window: DateWindow) -> Column:
    return col("outcome_date").between(window.min_date, window.max_date)


def _join_per_window(
    log: DataFrame, entity_lookup: DataFrame, windows: Sequence[DateWindow], how: str
) -> DataFrame:
    """Join the log to an entity lookup table, then explode each row into the windows containing its validity period."""
    indexed_windows = nested_literal(
        [
            {
                "_window": index,
                "_start": window.min_date,
                "_end": window.max_date,
                "base_date": window.max_date,
            }
            for index, window in enumerate(windows)
        ],
        "array<struct<_window: int, _start: timestamp_ntz, _end: timestamp_ntz, base_date: date>>",
    )
    predictions = filter_by_window(
        _drop_null_ids(log), DateWindow.covering(windows)
    ).withColumn(EXPIRY, expiry(log))
    return (
        salted_lookup_join(predictions, entity_lookup, ["entity_id"], how)
        .select("*", inline(indexed_windows))
        .filter((col(EXECUTION) >= col("_start")) & (col(EXPIRY) <= col("_end")))
        .drop("_start", "_end")
    )
