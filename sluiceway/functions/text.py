"""Predicates on raw strings. Null and '' count as blank; whitespace does not."""

import operator
import string
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, nullif, translate, trim


def quote_name(name: str) -> str:
    """Escape an identifier, since CSV headers may contain spaces, dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(value: Column | str) -> Column:
    """Resolve a string as an exact column name, or return a Column unchanged."""
    return col(quote_name(value)) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions, lit(True))


def is_blank(value: Column | str) -> Column:
    """Return true for null or empty strings. The result is never null."""
    text = column(value)
    return text.isNull() | (text == "")


def key_present(value: Column | str) -> Column:
    """Return true for strings that are neither null nor empty."""
    return ~is_blank(value)


def blank_to_null(value: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(column(value), lit(""))


def normalize_id(value: Column | str) -> Column:
    """Trim spaces and uppercase ASCII letters to fix common data entry errors."""
    return translate(
        trim(column(value)), string.ascii_lowercase, string.ascii_uppercase
    )
