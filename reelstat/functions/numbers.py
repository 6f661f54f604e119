"""Strict parsing of numeric strings.

Spark's casts also accept ``NaN``, ``Infinity``, ``5f``, ``1d`` and hexadecimal, so values are
validated with a regex before casting. Leading and trailing spaces are ignored, and non-numeric
values become null.

Each function references its input only once. Spark would re-evaluate it for every reference in
the branches of a ``when``, which doubles the cost of parsing an amount.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"[+-]?[0-9]++"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_SCIENTIFIC_PATTERN = rf"{_DECIMAL_PATTERN}(?:[eE]{_INTEGER_PATTERN})?"


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    matches = F.regexp_extract_all(text, F.lit(rf"\A *+({pattern}) *+\z"), 1)
    return F.get(matches, 0).try_cast(data_type)


def parse_int(text: Column) -> Column:
    """Parse an optionally signed 32-bit integer; null if invalid or out of range."""
    return _cast_if_matches(text, _INTEGER_PATTERN, "int")


def parse_decimal(text: Column, precision: int, scale: int) -> Column:
    """Parse a decimal with no exponent, rounding half away from zero; null on overflow."""
    return _cast_if_matches(text, _DECIMAL_PATTERN, f"decimal({precision},{scale})")


def parse_double(text: Column) -> Column:
    """Parse a double with an optional exponent; null if invalid or not finite."""
    value_array = F.array(_cast_if_matches(text, _SCIENTIFIC_PATTERN, "double"))
    return F.get(F.array_remove(F.array_remove(value_array, math.inf), -math.inf), 0)
