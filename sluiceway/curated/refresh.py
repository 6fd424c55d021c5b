"""Incremental mart refresh that rebuilds only the partitions affected by a daily load."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct
from pyspark.sql.types import StructType

from sluiceway.dataset import LOGICAL_DATE
from sluiceway.operators.calendar import date_literal, on_days
from sluiceway.plans.loader import load_staged
from sluiceway.telemetry import KEY
from sluiceway.warehouse import Partitioning, Table, TableSpec, Warehouse
from sluiceway.warehouse.census import PartitionRowCounts
from sluiceway.warehouse.layers import CURATED
from sluiceway.warehouse.schemas import BY_LOAD

BY_EVENT_DATE = Partitioning("event_date")


def metric_totals(core: DataFrame) -> DataFrame:
    """Compute the reading count, distinct device count and value sum per event date and metric."""
    return core.groupBy("event_date", "event_type").agg(
        count("*").alias("readings"),
        count_distinct("device_id").alias("devices"),
        F.sum("metric_value").alias("metric_sum"),
    )


def open_mart(warehouse: Warehouse) -> Table:
    """Return the curated table that stores :func:`metric_totals`."""
    schema = metric_totals(warehouse.core.read()).schema
    return warehouse.table(
        CURATED, TableSpec("metric_totals", schema, partitioning=BY_EVENT_DATE)
    )


def build_mart(warehouse: Warehouse) -> Table:
    """Fully rebuild the mart from core."""
    mart = open_mart(warehouse)
    mart.replace(metric_totals(warehouse.core.read()))
    return mart


def load_and_refresh(
    logical_date: date, warehouse: Warehouse, run_time: datetime
) -> list[date]:
    """Load a staged date into core, rebuild the affected mart partitions, and return their dates.

    A correction can change a reading's event date, and the old date is lost once core is written.
    The affected dates are therefore persisted before the upsert, so a rerun can recover them if
    this run fails before the mart is written.
    """
    schema = StructType.fromDDL("event_date date, logical_date date")
    change_log = warehouse.table(
        CURATED, TableSpec("metric_totals_changes", schema, (), BY_LOAD)
    )

    def record_affected_dates(existing: DataFrame, incoming: DataFrame) -> None:
        replaced = existing.join(incoming, list(KEY), "left_semi")
        affected_dates = (
            replaced.select("event_date")
            .union(incoming.select("event_date"))
            .distinct()
        )
        change_log.append(
            affected_dates.withColumn(LOGICAL_DATE, date_literal(logical_date)),
            clustered=True,
        )

    load_staged([logical_date], warehouse, run_time, record_affected_dates)
    mart = open_mart(warehouse)
    affected_dates = sorted(mart.partitions_of(change_log.read([logical_date])))
    if affected_dates:
        partitions = PartitionRowCounts.of(
            warehouse.core, "event_date"
        ).partitions_with(affected_dates)
        affected_rows = warehouse.core.read(partitions).filter(
            on_days("event_date", affected_dates)
        )
        mart.replace_partitions(metric_totals(affected_rows), affected_dates)
    return affected_dates
