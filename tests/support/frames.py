"""Helpers for creating small DataFrames and inspecting them as plain Python values."""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from sluiceway.session import create_small_dataframe


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    columns = StructType.fromDDL(schema).names
    return create_small_dataframe(
        spark, (dict(zip(columns, row, strict=True)) for row in rows), schema
    )


def count_row_occurrences(df: DataFrame, *columns: str) -> Counter:
    """Count occurrences of each row, keyed by tuple, or by value if a single column is given."""
    rows = (df.select(*columns) if columns else df).collect()
    return Counter(row[0] if len(columns) == 1 else tuple(row) for row in rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, with AQE off to prevent coalescing."""
    with configured(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        partition_ids = (
            df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
        )
    return max(Counter(partition_ids).values()) / len(partition_ids)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
