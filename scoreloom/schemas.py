"""Table schemas and up-front validation of input DataFrames."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, raise_error
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from scoreloom.errors import SchemaError
from scoreloom.features import Features

PREDICTION_LOG = """
    entity_id string, y_pred double, prediction_execution_date timestamp_ntz NOT NULL,
    prediction_window_sec bigint NOT NULL, prediction_type string NOT NULL,
    model_version_id string NOT NULL, model_name string NOT NULL, model_id string NOT NULL,
    y_actual double, explanation string, feature_skew string
"""

# Column names for a prediction's execution and expiry timestamps.
EXECUTION = "prediction_execution_date"
EXPIRY = "prediction_valid_until"
# Join keys that match labels, explanations and skew reports to logged predictions.
UPDATE_KEYS = ("entity_id", EXECUTION, "model_name")

PAIRS = """
    y_actual double, y_pred double, entity_id string, prediction_execution_date string, model_name string
"""

TRAIN_METRICS = """
    model_id string NOT NULL, model_version_id string NOT NULL, model_name string NOT NULL,
    written_at timestamp_ntz NOT NULL, metrics string NOT NULL
"""

OOS_METRICS = """
    model_id string NOT NULL, model_version_id string NOT NULL, model_name string NOT NULL,
    written_at timestamp_ntz NOT NULL, train_metrics string NOT NULL, oos_metrics string NOT NULL
"""

MODEL_CONFIGS = """
    model_name string NOT NULL, default_version_id string, window_len_day int, schedule_frequency_day int,
    prediction_window_sec bigint, prediction_type string, eval_metrics array<string>, target_metric string,
    target_metric_threshold double, enable_explanation boolean, enable_drift_monitoring boolean,
    sample_rate double, monitor_interval_hrs int, default_skew_threshold double, skew_thresholds string,
    attrib_skew_thresholds string, drift_thresholds string
"""

TIME_TYPES = (DateType, TimestampType, TimestampNTZType)

_FEATURE_TYPES = {
    "string": StringType,
    "boolean": BooleanType,
    "bigint": IntegralType,
    "double": NumericType,
}


def request_log_schema(entity_column: str, features: Features) -> str:
    """Return the DDL schema of an endpoint's request/response log for the given entity column and features."""
    fields = ", ".join(f"{name}: {dtype}" for name, dtype in features.types.items())
    return f"""
        request_id bigint, logging_time timestamp_ntz, received_at timestamp_ntz, endpoint string,
        model_name string, model_version_id string,
        instances array<struct<{entity_column}: string, {fields}>>, predictions array<double>
    """


def column_names(schema: str) -> list[str]:
    return StructType.fromDDL(schema).names


def require_columns(df: DataFrame, columns: Iterable[str], input_name: str) -> None:
    """Raise SchemaError listing any missing columns; `input_name` identifies the input in the message."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise SchemaError(
            f"{input_name} lacks the columns {missing}; it has {df.columns}"
        )


def require_integer(df: DataFrame, column: str, input_name: str) -> None:
    require_columns(df, [column], input_name)
    dtype = df.schema[column].dataType
    if not isinstance(dtype, IntegralType):
        raise SchemaError(
            f"column {column} of {input_name} must be an integer, not {dtype.simpleString()}"
        )


def is_integer_order_column(df: DataFrame, column: str | None, input_name: str) -> bool:
    """Return whether the ordering column has an integer type, or False if `column` is None.

    Raise SchemaError if the column is missing or is not an integer, date or timestamp.
    """
    if column is None:
        return False
    require_columns(df, [column], input_name)
    dtype = df.schema[column].dataType
    if not isinstance(dtype, (IntegralType, *TIME_TYPES)):
        raise SchemaError(
            f"column {column} of {input_name} must be an integer or a time, not {dtype.simpleString()}"
        )
    return isinstance(dtype, IntegralType)


def require_features(df: DataFrame, features: Features, input_name: str) -> None:
    """Validate that every feature column exists and is compatible with its declared type."""
    require_columns(df, features, input_name)
    type_mismatches = [
        f"{name} is {df.schema[name].dataType.simpleString()}, not {dtype}"
        for name, dtype in features.types.items()
        if not isinstance(df.schema[name].dataType, _FEATURE_TYPES[dtype])
    ]
    if type_mismatches:
        raise SchemaError(
            f"{input_name} has features of the wrong type: {'; '.join(type_mismatches)}"
        )


def entity_id(df: DataFrame, entity_column: str, input_name: str) -> Column:
    """Cast the entity column to the string key used by the prediction log.

    Only integers and strings are accepted: a floating-point 12 would become '12.0' and fail to match in joins.
    """
    require_columns(df, [entity_column], input_name)
    dtype = df.schema[entity_column].dataType
    if not isinstance(dtype, IntegralType | StringType):
        raise SchemaError(
            f"column {entity_column} of {input_name} must be an integer or text, not {dtype.simpleString()}"
        )
    return col(entity_column).cast("string").alias("entity_id")


def enforce_schema(df: DataFrame, schema: str, input_name: str) -> DataFrame:
    """Validate `df` against the schema and select the schema's columns in order.

    Missing columns and type mismatches raise SchemaError immediately. NOT NULL constraints are checked
    lazily: a violation fails the action that evaluates it, so a write with invalid rows commits nothing.
    """
    expected_schema = StructType.fromDDL(schema)
    require_columns(df, expected_schema.names, input_name)
    actual_types = dict(df.dtypes)
    type_mismatches = [
        f"{field.name} is {actual_types[field.name]}, not {field.dataType.simpleString()}"
        for field in expected_schema
        if actual_types[field.name] != field.dataType.simpleString()
    ]
    if type_mismatches:
        raise SchemaError(
            f"{input_name} has columns of the wrong type: {'; '.join(type_mismatches)}"
        )
    return df.select(
        *(_assert_not_null(field, input_name) for field in expected_schema)
    )


def _assert_not_null(field: StructField, input_name: str) -> Column:
    if field.nullable:
        return col(field.name)
    return coalesce(
        field.name, raise_error(f"{input_name} has a null in {field.name}")
    ).alias(field.name)
