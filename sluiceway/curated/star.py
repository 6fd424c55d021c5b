"""Star schema over core: a fact table of readings with device, metric and date dimensions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dayofmonth,
    lit,
    month,
    pmod,
    row_number,
    xxhash64,
    year,
)

from sluiceway.operators.skew import lookup_join
from sluiceway.scratch import materialize
from sluiceway.session import run_concurrently
from sluiceway.telemetry import KEY
from sluiceway.warehouse import Partitioning, Warehouse

# Small enough that keys lose no precision in tools that store numbers as doubles.
HASH_BITS = 48


@dataclass(frozen=True)
class StarSchema:
    """The published fact table and its three dimension tables."""

    devices: DataFrame
    types: DataFrame
    dates: DataFrame
    facts: DataFrame

    def flattened(self) -> DataFrame:
        """Join the facts to their dimensions to produce a denormalized reporting view."""
        df = lookup_join(self.facts, self.devices, ["device_key"], "inner")
        df = lookup_join(df, self.types, ["type_key"], "inner")
        df = lookup_join(df, self.dates, ["date_key"], "inner")
        attributes = [
            "device_name",
            "status",
            "date_key",
            "iso_weekday",
            "device_key",
            "type_key",
        ]
        return df.select(*KEY, "metric_value", *attributes)


def publish_star_schema(
    core_df: DataFrame, master_df: DataFrame, warehouse: Warehouse
) -> StarSchema:
    """Rebuild the fact and dimension tables in the curated layer.

    The device dimension includes registered devices with no readings and unregistered devices with
    readings. Surrogate keys are hashes of the natural keys, so they are stable across builds and
    can be computed on the facts without a join. Only hash collisions need numbering and a lookup.
    """
    devices_df = master_df.select("device_id", "device_name", "status").join(
        core_df.select("device_id").distinct(), "device_id", "full"
    )
    types_df, dates_df = (
        core_df.select(name).distinct() for name in ("event_type", "event_date")
    )
    weekday = (F.weekday("event_date") + 1).alias("iso_weekday")
    dim_device, dim_type, dim_date = run_concurrently(
        warehouse.spark,
        lambda: warehouse.publish(
            "dim_device", _build_dimension(devices_df, "device_id", "device_key")
        ),
        lambda: warehouse.publish(
            "dim_type", _build_dimension(types_df, "event_type", "type_key")
        ),
        lambda: warehouse.publish(
            "dim_date", dates_df.select(_date_key(), "*", weekday)
        ),
    )

    readings_df = core_df.select(*KEY, "metric_value", _date_key())
    keyed_df = _with_surrogate_key(readings_df, dim_device, "device_id", "device_key")
    keyed_df = _with_surrogate_key(keyed_df, dim_type, "event_type", "type_key")
    fact_df = keyed_df.select(
        "device_key", "type_key", "date_key", "event_timestamp", "metric_value"
    )
    fact_reading = warehouse.publish(
        "fact_reading", fact_df, Partitioning("date_key", "int")
    )
    return StarSchema(dim_device, dim_type, dim_date, fact_reading)


def _build_dimension(df: DataFrame, natural_key: str, surrogate_key: str) -> DataFrame:
    collision_index = (
        row_number().over(Window.partitionBy(_hash(natural_key)).orderBy(natural_key))
        - 1
    )
    return df.select(
        (_hash(natural_key) + collision_index.cast("long") * 2**HASH_BITS).alias(
            surrogate_key
        ),
        "*",
    )


def _with_surrogate_key(
    fact_df: DataFrame, dim_df: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    collisions_df = dim_df.filter(col(surrogate_key) >= 2**HASH_BITS).select(
        natural_key, surrogate_key
    )
    if collisions_df.isEmpty():
        return fact_df.withColumn(surrogate_key, _hash(natural_key))
    joined_df = lookup_join(
        fact_df, materialize(collisions_df, "displaced-keys"), [natural_key]
    )
    return joined_df.withColumn(
        surrogate_key, coalesce(surrogate_key, _hash(natural_key))
    )


def _hash(col_name: str) -> Column:
    return pmod(xxhash64(col_name), lit(2**HASH_BITS))


def _date_key() -> Column:
    event_date = col("event_date")
    return (
        year(event_date) * 10_000 + month(event_date) * 100 + dayofmonth(event_date)
    ).alias("date_key")
