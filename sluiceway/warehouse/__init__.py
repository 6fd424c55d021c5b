"""Parquet tables in the Spark catalog, organized into staging, core and curated layers."""

from sluiceway.warehouse.layers import Sandbox, Warehouse
from sluiceway.warehouse.table import ExternalTable, Partitioning, Table, TableSpec

__all__ = [
    "ExternalTable",
    "Partitioning",
    "Sandbox",
    "Table",
    "TableSpec",
    "Warehouse",
]
