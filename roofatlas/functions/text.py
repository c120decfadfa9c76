"""String helpers for tooltips, CSV fields and file names."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring_index,
    trim,
    url_decode,
    when,
)
from pyspark.sql.types import FractionalType, StructType

_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"'
# Matches one field and its trailing comma. A quote opens a quoted value only at the start of a field.
_CSV_FIELD_PATTERN = rf'\G( *+(?:{_QUOTED_FIELD_PATTERN}|(?!"))[^,]*+),'

# Characters that are not allowed in a file name, plus the escape character itself.
_NAME_ESCAPES = {"%": "%25", "/": "%2F", ":": "%3A", "\\": "%5C"}
# Spark's readers skip files whose names start with one of these characters.
_HIDDEN_PREFIX_ESCAPES = {".": "%2E", "_": "%5F"}


def format_plain_number(value: Column) -> Column:
    """Format a number without an exponent or trailing zeros, such as 0, 0.1, 0.25 or 1."""
    decimal_string = value.try_cast("decimal(38, 6)").cast("string")
    return coalesce(
        regexp_replace(decimal_string, r"\.?0*\z", ""), value.cast("string")
    )


def fill_template(template: str, schema: StructType) -> Column:
    """Replace the ``{column}`` placeholders in `template` with a row's values. Return null if any of them is null."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if name is None:
            continue
        if name not in schema.names:
            raise ValueError(
                f"The template names {name!r}, which is not among the columns {schema.names}"
            )
        is_fractional = isinstance(schema[name].dataType, FractionalType)
        parts.append(
            format_plain_number(col(name))
            if is_fractional
            else col(name).cast("string")
        )
    return concat(*parts)


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into raw fields. Return null if it has an unclosed quote."""
    terminated_line = concat(line, lit(","))
    fields = regexp_extract_all(terminated_line, lit(_CSV_FIELD_PATTERN))
    is_fully_parsed = regexp_replace(terminated_line, _CSV_FIELD_PATTERN, "") == ""
    return when(~line.contains('"'), split(line, ",")).when(is_fully_parsed, fields)


def csv_value(field: Column) -> Column:
    """Unquote a CSV field and trim surrounding spaces."""
    trimmed = trim(field)
    unquoted = replace(
        regexp_replace(trimmed, rf"\A{_QUOTED_FIELD_PATTERN}", "$1"),
        lit('""'),
        lit('"'),
    )
    return when(trimmed.startswith('"'), trim(unquoted)).otherwise(trimmed)


def escape_file_name(value: Column) -> Column:
    """Escape a string for use in a file name, so that data values cannot cause path traversal."""
    for character, escape in _NAME_ESCAPES.items():
        value = replace(value, lit(character), lit(escape))
    for character, escape in _HIDDEN_PREFIX_ESCAPES.items():
        value = regexp_replace(value, rf"\A[{character}]", escape)
    return value


def unescape_file_name(name: Column) -> Column:
    """Decode a name produced by `escape_file_name`."""
    for character, escape in reversed((_NAME_ESCAPES | _HIDDEN_PREFIX_ESCAPES).items()):
        name = replace(name, lit(escape), lit(character))
    return name


def source_file_path() -> Column:
    """Return the path of a row's source file, decoding the URL escapes that Spark adds."""
    return url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))


def source_file_name() -> Column:
    return substring_index(source_file_path(), "/", -1)
