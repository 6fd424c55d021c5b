"""Arithmetic helpers for cases where Spark's operators lose precision or raise errors."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    coalesce,
    floor,
    greatest,
    lit,
    try_divide,
    try_multiply,
    when,
)

from sluiceway.functions.text import column

UNITS_PER_ONE = 10**18


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 when the denominator is 0."""
    return coalesce(try_divide(column(numerator), column(denominator)), lit(0.0))


def exact_units(value: Column | str) -> Column:
    """Convert a ``decimal(38,18)`` to an integer count of 10^-18 units, as ``decimal(38,0)``.

    Spark reduces the scale when it subtracts or multiplies values that use all 38 digits.
    Integers have no decimal places to lose, so arithmetic on them is either exact or overflows.
    """
    number = column(value)
    scale_factor = lit(UNITS_PER_ONE).cast("decimal(19,0)")
    # The product overflows at 10^14 and above, so fall back to scaling the integer and fraction separately.
    product = try_multiply(number, scale_factor).cast("decimal(38,0)")
    integer_part = when(number < 0, ceil(number)).otherwise(floor(number))
    return coalesce(
        product,
        integer_part * scale_factor + (number % 1 * scale_factor).cast("decimal(18,0)"),
    )


def exact_abs(units: Column) -> Column:
    """Return an integer's exact absolute value. Spark's ``abs`` rounds negative decimals to 34 digits."""
    return greatest(units, 0 - units)
