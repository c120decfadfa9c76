"""Extract values from JSON strings.

Input that is not exactly one valid JSON document yields null. For duplicate keys, the last value is used.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    to_json,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import StringType, StructType

from roofatlas.functions.numbers import parse_decimal

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}

# Randomized so that it cannot collide with a key in the input.
_SENTINEL_KEY = f"k{uuid.uuid4().hex[:16]}"


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once no matter how often `func` references it."""
    return transform(array(value), func)[0]


def to_json_text(schema: StructType, column_name: str) -> Column:
    """Serialize a variant, map or struct column to JSON. String columns are returned unchanged."""
    return (
        col(column_name)
        if isinstance(schema[column_name].dataType, StringType)
        else to_json(column_name)
    )


def parse_json_object(text: Column, fields: str | None = None) -> Column:
    """Parse a JSON object as a struct of `fields`, or a string map by default; null if malformed or off-schema.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the input is wrapped in
    an array and followed by a sentinel, and is accepted only if the parsed array has one item and then the sentinel.
    The parser also recovers from some errors, but reports them in the corrupt record column.
    """
    item_type = (
        f"struct<{fields}, {_SENTINEL_KEY}: string>"
        if fields
        else "map<string, string>"
    )
    wrapped = concat(
        lit(f'{{"{_SENTINEL_KEY}":['), text, lit(f',{{"{_SENTINEL_KEY}":""}}]}}')
    )
    options = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "error"}

    def unwrap_if_valid(parsed: Column) -> Column:
        items = parsed[_SENTINEL_KEY]
        return when(
            get(items, 1)[_SENTINEL_KEY].isNotNull() & parsed["error"].isNull(),
            get(items, 0),
        )

    return _bind_once(
        from_json(
            wrapped, f"{_SENTINEL_KEY} array<{item_type}>, error string", options
        ),
        unwrap_if_valid,
    )


def get_number_at_path(text: Column, *path: str) -> Column:
    """Extract a finite number, quoted or unquoted, at a fixed key path."""
    data_type = "string"
    for key in reversed(path[1:]):
        data_type = f"struct<`{key}`: {data_type}>"
    value = parse_json_object(text, f"`{path[0]}`: {data_type}")
    for key in path:
        value = value[key]
    return _bind_once(value, parse_decimal)


def get_number_by_key(text: Column, key: Column) -> Column:
    """Extract a finite number, quoted or unquoted, by a per-row top-level key that is matched literally."""
    entries = map_entries(parse_json_object(text))
    last_match = try_element_at(
        F.filter(entries, lambda entry: entry["key"] == key), lit(-1)
    )
    return _bind_once(last_match["value"], parse_decimal)
