"""Strict number parsing, and arithmetic helpers for rates and colour scales."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, try_divide, when

# A cast alone would also accept "1d", "0x1p3", "NaN" and "Infinity".
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
INTEGER_PATTERN = r"[+-]?[0-9]++"


def array_sql(values: Iterable, item_type: str = "int") -> str:
    """Build SQL for a constant numeric array. Encoding it as JSON avoids one query plan node per value."""
    return f"from_json('{json.dumps(list(values), separators=(',', ':'))}', 'array<{item_type}>')"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinity with null."""
    return when(F.abs(value) < float("inf"), value)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a finite double, allowing surrounding spaces; null if invalid."""
    return when(
        text.rlike(rf"\A *{DECIMAL_PATTERN} *\z"),
        finite_or_null(text.try_cast("double")),
    )


def parse_integer(text: Column) -> Column:
    """Parse an integer string as a bigint, allowing surrounding spaces; null if invalid."""
    return when(text.rlike(rf"\A *{INTEGER_PATTERN} *\z"), text.try_cast("bigint"))


def deterministic_sum(value: Column) -> Column:
    """Sum to ten decimal places. Unlike a floating-point sum, the result does not depend on row order."""
    return F.sum(value.cast("decimal(28, 10)")).cast("double")


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return an unrounded percentage on a 0 to 100 scale; null when the denominator is 0."""
    return try_divide(numerator, denominator) * 100


def round_to_hundredths(value: Column) -> Column:
    """Round to two decimal places as NumPy does: scale, round half to even, then scale back.

    Spark's ``round`` and ``bround`` use the decimal representation instead, and round 23/40 to 0.58, not 0.57.
    """
    return rint(value * 100) / 100


def clamp(value: Column, low: float | None = None, high: float | None = None) -> Column:
    """Clamp a value to the optional bounds. A bound of 0 is applied like any other, and nulls are preserved."""
    if low is not None:
        value = when(value < low, low).otherwise(value)
    if high is not None:
        value = when(value > high, high).otherwise(value)
    return value


def rescale(value: Column, low: Column, high: Column) -> Column:
    """Min-max scale a value, mapping `low` to 0 and `high` to 1; null when they are equal."""
    return try_divide(value - low, high - low)
