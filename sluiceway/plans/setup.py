"""Warehouse initialization and migration of existing data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sluiceway.dataset import Dataset
from sluiceway.errors import LoadError
from sluiceway.operators.profile import profile_completeness
from sluiceway.telemetry import TELEMETRY
from sluiceway.warehouse import Table, Warehouse
from sluiceway.warehouse.layers import CORE, LAYERS, STAGING


def init_warehouse(
    spark: SparkSession,
    location: str,
    dataset: Dataset = TELEMETRY,
    prefix: str | None = None,
) -> Warehouse:
    """Create the three layers and four tables if they do not exist, preserving existing data."""
    warehouse = Warehouse(spark, location, dataset, prefix=prefix)
    for layer in LAYERS:
        warehouse.layer(layer)
    _open_tables(warehouse)
    return warehouse


def build_warehouse_inventory(warehouse: Warehouse) -> DataFrame:
    """Return the row count and null count for every column of the four warehouse tables."""
    return reduce(
        DataFrame.union,
        (
            profile_completeness(table.read()).select(
                lit(layer).alias("layer"),
                lit(table.spec.name).alias("table_name"),
                "column_name",
                col("total_rows").alias("row_count"),
                col("null_rows").alias("null_count"),
            )
            for layer, table in _open_tables(warehouse)
        ),
    )


def rewrite_core(rows: DataFrame, core: Table) -> None:
    """Overwrite a core table partitioned by day with ``rows`` and verify the row count."""
    core.replace(rows)
    expected = rows.count()
    actual = core.read().count()
    if actual != expected:
        raise LoadError(
            f"{core.spec.name} holds {actual} rows after {expected} were moved to it"
        )


def _open_tables(warehouse: Warehouse) -> list[tuple[str, Table]]:
    return [
        (STAGING, warehouse.staging),
        (STAGING, warehouse.rejects),
        (CORE, warehouse.master),
        (CORE, warehouse.core),
    ]
