"""Column expressions shared by the corpus operators."""

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    explode,
    from_json,
    inline,
    lit,
    md5,
    regexp_extract_all,
    shiftright,
    struct,
    transform,
    unhex,
)

from sluiceway.functions.text import column
from sluiceway.session import create_small_dataframe

WORD = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(column(text), lit(""))


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(null_to_empty(text), lit(WORD), 0)


def fingerprint(text: Column | str) -> Column:
    """Return a 16-byte MD5 digest to use as a join key, to avoid shuffling the full text."""
    return unhex(md5(null_to_empty(text)))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers without converting to floating point."""
    return call_function("div", dividend, lit(divisor))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row however often it is referenced.

    Spark's subexpression elimination does not apply across or within lambdas, and filter pushdown
    inlines named columns. Without this, an array indexed in a lambda is rebuilt for each element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def parsed_literal(value: Any, data_type: str) -> Column:
    """Build a long constant from JSON, sent to the JVM in one call and parsed once by the optimizer."""
    return from_json(lit(json.dumps(value, ensure_ascii=False)), data_type)


def large_literal(spark: SparkSession, value: Any, data_type: str) -> DataFrame:
    """Wrap a multi-megabyte constant for :func:`with_lookup`, to avoid embedding it in every plan."""
    return create_small_dataframe(spark, [{"value": value}], f"value {data_type}")


def with_lookup(
    df: DataFrame,
    name: str,
    value: Column,
    compute: Callable[[Column, Column], Column],
    **tables: DataFrame,
) -> DataFrame:
    """Add ``compute(value, tables)`` as a column. Each table is a single value sent once per task.

    Subqueries are not allowed inside higher-order functions, so they are projected as a column
    first. Spark must inline that column to avoid copying it into every row, and it does because
    the generator isolates the other expressions.
    """
    row = struct(*columns_except(df, name)).alias("row")
    input_df = df.select(row, explode(array(value)).alias("value")).withColumn(
        "tables", struct(*(table.scalar().alias(key) for key, table in tables.items()))
    )
    result = let(input_df["tables"], lambda bound: compute(input_df["value"], bound))
    return input_df.select("row.*", result.alias(name))


def hash_range_bucket(hash_value: Column | str, min_buckets: int) -> Column:
    """Assign a 64-bit hash to an equal-width range bucket, with buckets numbered in hash order."""
    return shiftright(hash_value, 64 - min_buckets.bit_length())


def columns_except(df: DataFrame, *names: str) -> list[Column]:
    """Return all columns except the given lowercase names, ignoring column case as Spark does."""
    return [column(name) for name in df.columns if name.lower() not in names]


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field as a column. Filtering on these columns does not recompute them."""
    inlined_fields = inline(array(struct_col))
    return df.select(
        *columns_except(df, *df.select(inlined_fields).columns), inlined_fields
    )
