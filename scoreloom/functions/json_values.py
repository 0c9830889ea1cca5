"""Strict JSON parsing and typed value extraction.

Spark's JSON readers are lenient: they accept single quotes, ignore trailing text after the first value and
coerce "3" to 3. Labels and metrics must be unambiguous, so these functions allow none of that.
"""

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    schema_of_variant,
    substring_index,
    to_json,
    transform,
    when,
)

from scoreloom.errors import TooLargeError

MAX_LITERAL_BYTES = 64 * 2**20

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL = "seal"

# JSON value types accepted for each SQL type, as reported by `schema_of_variant`.
_JSON_KINDS = {
    "string": ["STRING"],
    "boolean": ["BOOLEAN"],
    "bigint": ["BIGINT"],
    "double": ["BIGINT", "DECIMAL", "DOUBLE"],
}


def parse_json_object(text: Column, fields: str) -> Column:
    """Parse `fields`, e.g. 'a: variant, b: array<variant>', from text that must be exactly one JSON object."""
    return _parse_strict(text, f"struct<{fields}, {_SENTINEL}: bigint>")


def parse_json_map(text: Column) -> Column:
    """Parse text into a map of variants, or return null if it is not exactly one JSON object."""
    return _parse_strict(text, "map<string, variant>")


def json_value(value: Column, sql_type: str) -> Column:
    """Cast a variant to `sql_type` if its JSON type matches; otherwise return null."""
    variant_type = substring_index(schema_of_variant(value), "(", 1)
    return when(variant_type.isin(_JSON_KINDS[sql_type]), value.try_cast(sql_type))


def is_json_null(value: Column) -> Column:
    return value.isNull() | is_variant_null(value)


def quote_json_string(text: Column) -> Column:
    """Encode text as a JSON string with minimal escaping."""
    return to_json(text.cast("variant"))


def nested_literal(value: Any, sql_type: str) -> Column:
    """Build one literal from a list or mapping. Its size is limited because the plan ships it to every executor."""
    text = json.dumps(value, default=str)
    if len(text) > MAX_LITERAL_BYTES:
        raise TooLargeError(f"a constant of {len(text)} bytes is too large for a plan")
    return from_json(lit(text), sql_type, {"mode": "FAILFAST"})


def _parse_strict(text: Column, sql_type: str) -> Column:
    """Parse the text as the first element of an array, followed by a sentinel containing the text's hash.

    The parser reaches the sentinel only if there is no trailing content after the first JSON value.
    """
    text_hash = F.hash(text)
    wrapped = concat(
        lit("["), text, lit(f',{{"{_SENTINEL}":'), text_hash.cast("string"), lit("}]")
    )

    def unwrap_if_valid(items: Column) -> Column:
        return when(
            get(items, 1)[_SENTINEL].try_cast("bigint") == text_hash, get(items, 0)
        )

    # Bind the parsed array to a lambda variable so it can be referenced twice without being parsed twice.
    parsed = from_json(wrapped, f"array<{sql_type}>", _STRICT_JSON_OPTIONS)
    return get(transform(array(parsed), unwrap_if_valid), 0)
