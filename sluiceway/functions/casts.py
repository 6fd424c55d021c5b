"""Strict casts from strings to typed values.

Spark's casts are lenient: they parse ``2025`` and ``2025-03-01 junk`` as dates, trim padding and
round extra digits. These casts first match the entire string against a pattern and return null
if it does not match, regardless of the session's ANSI mode or time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, when
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    TimestampNTZType,
)

from sluiceway.functions.text import blank_to_null, column

# Patterns for ISO dates, times of day, time zone suffixes and integers.
DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
ZONE_PATTERN = r"(?:Z|[+-]\d\d(?::\d\d)?)"
INTEGER_PATTERN = r"[+-]?\d+"

# Fast path for the most common timestamp format. The cast itself validates the field ranges.
_PLAIN_TIMESTAMP = r"\A[1-9]\d\d\d-\d\d-\d\d[ T]\d\d:\d\d:\d\d\z"


def cast_matching(value: Column | str, pattern: str, data_type: DataType) -> Column:
    """Cast to ``data_type`` if the entire string matches ``pattern``; otherwise return null."""
    text = column(value)
    return when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def cast_date(value: Column | str) -> Column:
    """Parse a valid ``YYYY-MM-DD`` date in the years 0001 to 9999."""
    return cast_matching(value, DATE_PATTERN, DateType())


def cast_timestamp(value: Column | str) -> Column:
    """Parse a date and optional time as ``timestamp_ntz``, ignoring any time zone suffix."""
    text = column(value)
    pattern = rf"\A({DATE_PATTERN}(?:\z|[ T]{TIME_PATTERN})){ZONE_PATTERN}?\z"
    without_zone = blank_to_null(regexp_extract(text, pattern, 1))
    timestamp_text = when(text.rlike(_PLAIN_TIMESTAMP), text).otherwise(without_zone)
    return timestamp_text.try_cast(TimestampNTZType())


def cast_numeric(value: Column | str, precision: int = 38, scale: int = 18) -> Column:
    """Parse a plain decimal number that fits the precision and scale without rounding."""
    fraction_pattern = rf"(?:\.\d{{1,{scale}}})?" if scale else ""
    pattern = rf"[+-]?\d{{1,{max(precision - scale, 1)}}}{fraction_pattern}"
    return cast_matching(value, pattern, DecimalType(precision, scale))


def cast_text(value: Column | str, data_type: DataType) -> Column:
    """Apply the strict cast for ``data_type``, or Spark's ``try_cast`` if there is none."""
    match data_type:
        case TimestampNTZType():
            return cast_timestamp(value)
        case DateType():
            return cast_date(value)
        case DecimalType():
            return cast_numeric(value, data_type.precision, data_type.scale)
        case IntegralType():
            return cast_matching(value, INTEGER_PATTERN, data_type)
        case _:
            return column(value).try_cast(data_type)
