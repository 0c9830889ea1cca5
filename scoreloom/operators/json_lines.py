"""Held-out examples as JSON lines of the form {"X": [feature values in model order], "y": label}."""

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    struct,
    to_json,
    when,
)

from scoreloom.features import Features
from scoreloom.functions.json_values import is_json_null, parse_json_object, json_value
from scoreloom.functions.labels import is_finite
from scoreloom.operators.frames import with_column_no_pushdown

TEST_FILE_PREFIX = "test_"


def is_test_file(prefix: str = TEST_FILE_PREFIX) -> Column:
    return col("file_name").startswith(prefix)


def parse_lines(lines: DataFrame, features: Features) -> DataFrame:
    """Parse the `line` column, adding one typed column per feature, the label `y` and a `well_formed` flag.

    A line is well-formed if it is a single JSON object, `X` has exactly one element per feature, each null or of
    the feature's type, and `y` is a number that truncates to 0 or 1.
    """
    parsed = with_column_no_pushdown(
        lines,
        "_parsed",
        parse_json_object(col("line"), "X: array<variant>, y: variant"),
    )
    raw_values = {name: get("_parsed.X", index) for index, name in enumerate(features)}
    values = struct(
        *(
            json_value(raw_values[name], sql_type).alias(name)
            for name, sql_type in features.types.items()
        ),
        json_value(col("_parsed.y"), "double").try_cast("int").alias("y"),
    )
    typed = with_column_no_pushdown(parsed, "_values", values).select("*", "_values.*")
    checks = [
        array_size("_parsed.X") == len(raw_values),
        col("y").isin(0, 1),
        *(col(name).isNotNull() | is_json_null(raw_values[name]) for name in features),
    ]
    well_formed = coalesce(reduce(and_, checks), lit(False))
    return typed.select(
        *lines.columns, *features, "y", well_formed.alias("well_formed")
    )


def count_identical_lines(lines: DataFrame, *group_columns: str) -> DataFrame:
    """Deduplicate lines within each group, with their counts in `n`. Parsing is far more expensive than counting."""
    return lines.groupBy(*group_columns, "line").agg(count("*").alias("n"))


def parse_examples(lines: DataFrame, features: Features) -> DataFrame:
    """Replace `line` with parsed feature and label columns, dropping malformed rows."""
    return (
        parse_lines(lines, features).filter("well_formed").drop("line", "well_formed")
    )


def file_report(
    lines: DataFrame, features: Features, prefix: str = TEST_FILE_PREFIX
) -> DataFrame:
    """Report data quality counts for each file and whether it would be selected for evaluation."""
    is_valid = col("well_formed")
    is_empty = col("line") == ""
    has_null_feature = reduce(or_, (col(name).isNull() for name in features))
    return (
        parse_lines(lines, features)
        .groupBy("file_name")
        .agg(
            is_test_file(prefix).alias("selected"),
            count("*").alias("n_lines"),
            count_if(is_empty).alias("n_empty"),
            count_if(is_valid).alias("n_good"),
            count_if(~is_valid & ~is_empty).alias("n_malformed"),
            count_if(is_valid & (col("y") == 1)).alias("n_positive"),
            count_if(is_valid & has_null_feature).alias("n_incomplete"),
        )
    )


def serialize_example(features: Features, target: str) -> Column:
    """Serialize a row in the format read by `parse_lines`. JSON has no NaN or infinity, so they become null."""

    def to_variant(name: str, sql_type: str) -> Column:
        value = col(name).cast(sql_type)
        return (when(is_finite(value), value) if sql_type == "double" else value).cast(
            "variant"
        )

    feature_values = array(
        *(to_variant(name, sql_type) for name, sql_type in features.types.items())
    )
    return to_json(
        struct(feature_values.alias("X"), col(target).cast("int").alias("y"))
    )
