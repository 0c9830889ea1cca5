"""Expressions for parsing resource paths and text reports from an external monitor."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    instr,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    rtrim,
    substr,
    substring_index,
    when,
)

# Markers for the start of a resource path in a URL and the start of each anomaly in a monitoring report.
RESOURCE_MARKER = "projects/"
ANOMALY_MARKER = "anomaly_info"


def resource_path(url: Column) -> Column:
    """Extract the resource path, stripping the URL prefix and trailing slashes; null if there is no path."""
    start = instr(url, RESOURCE_MARKER)
    return when(start > 0, rtrim(substr(url, start), lit("/")))


def resource_id(path: Column) -> Column:
    """Return the last segment of a resource path."""
    return substring_index(path, "/", -1)


def last_anomaly(report: Column) -> Column:
    """Return the report from its last anomaly onward, with newlines removed; null if it has no anomaly."""
    tail = concat(lit(ANOMALY_MARKER), substring_index(report, ANOMALY_MARKER, -1))
    return when(report.contains(ANOMALY_MARKER), replace(tail, lit("\n")))


def extract_quoted_field(block: Column, name: str) -> Column:
    """Extract the value of the block's first `name: "text"` field; null if it is missing or truncated."""
    return get(regexp_extract_all(block, lit(f'{name}: "([^"]*)"'), 1), 0)


def extract_number_field(block: Column, name: str) -> Column:
    """Extract the unsigned decimal number immediately after the block's first `name: `; null if there is none."""
    return regexp_extract(block, rf"{name}: ([0-9]+(?:\.[0-9]+)?)?", 1).try_cast(
        "double"
    )
