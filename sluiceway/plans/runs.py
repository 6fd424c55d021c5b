"""Run-level lineage: tag each row with a load ID to distinguish deliveries for the same date."""

import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from copy import copy
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StringType, StructType

from sluiceway.operators.calendar import load_sequence_number
from sluiceway.operators.quality import CRITICAL_NULL
from sluiceway.operators.skew import lookup_join
from sluiceway.plans.loader import (
    LoadOutcome,
    Status,
    load_deliveries,
    split_into_batches,
)
from sluiceway.session import create_small_dataframe
from sluiceway.sources.landing import Delivery
from sluiceway.warehouse import Table, TableSpec, Warehouse
from sluiceway.warehouse.column_notes import annotated_field
from sluiceway.warehouse.layers import STAGING
from sluiceway.warehouse.table import PartitionValue

LOAD_ID = "load_id"

_RUN_REGISTRY_SCHEMA = (
    "load_id string, logical_date date, source_file string, run_time timestamp_ntz, "
    "outcome string, written_rows bigint"
)


def open_run_registry(warehouse: Warehouse) -> Table:
    """Open the run registry, which has one row per run. Crashed runs keep the outcome 'started'."""
    spec = TableSpec(
        f"{warehouse.dataset.name}_runs",
        StructType.fromDDL(_RUN_REGISTRY_SCHEMA),
        (LOAD_ID,),
    )
    return warehouse.table(STAGING, spec)


def load_as_runs(
    deliveries: Sequence[Delivery], warehouse: Warehouse, now: datetime
) -> dict[str, LoadOutcome]:
    """Load each file as a separate run and return the outcomes keyed by load ID, in load order.

    Each run appends to its date's staged rows and rejects, and validates and upserts only its own
    rows.
    """
    registry = open_run_registry(warehouse)
    outcomes = {}
    for table in (warehouse.staging, warehouse.rejects, warehouse.core):
        table.add_columns([annotated_field(LOAD_ID, StringType(), header=None)])

    for batch in split_into_batches(deliveries):
        load_ids = {delivery.logical_date: uuid.uuid4().hex for delivery in batch}
        entries = [
            vars(delivery) | {LOAD_ID: load_id, "run_time": now, "outcome": "started"}
            for delivery, load_id in zip(batch, load_ids.values(), strict=True)
        ]
        registry.append(
            create_small_dataframe(
                warehouse.spark, entries, _RUN_REGISTRY_SCHEMA
            ).coalesce(1)
        )

        scoped_warehouse = copy(warehouse)
        scoped_warehouse.staging = _RunScopedTable(
            **vars(warehouse.staging), ids=load_ids
        )
        scoped_warehouse.rejects = _RunScopedTable(
            **vars(warehouse.rejects), ids=load_ids
        )
        scoped_warehouse.core = _LoadIdTable(**vars(warehouse.core), ids=load_ids)
        for entry, load in zip(
            entries, load_deliveries(batch, scoped_warehouse, now), strict=True
        ):
            written_rows = (
                load.upsert.survivor_rows if load.status == Status.LOADED else 0
            )
            entry |= {"outcome": load.status.value, "written_rows": written_rows}
            outcomes[entry[LOAD_ID]] = load
        registry.upsert(
            create_small_dataframe(warehouse.spark, entries, _RUN_REGISTRY_SCHEMA)
        )
    return outcomes


def count_rows_per_run(warehouse: Warehouse) -> DataFrame:
    """Return the run registry with current ``staged_rows``, ``rejected_rows`` and ``core_rows``."""
    is_first_reason = (
        col("reject_reason") == CRITICAL_NULL
    ) | ~warehouse.dataset.any_blank()
    tables = {
        "staged_rows": warehouse.staging.read(),
        "rejected_rows": warehouse.rejects.read().filter(is_first_reason),
        "core_rows": warehouse.core.read(),
    }
    runs_df = open_run_registry(warehouse).read()
    for name, df in tables.items():
        runs_df = runs_df.join(
            df.groupBy(LOAD_ID).agg(count("*").alias(name)), LOAD_ID, "left"
        )
    return runs_df.fillna(0, list(tables))


def trace_readings(keys: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the core rows matching ``keys``, with their run's ``source_file`` and ``run_time``."""
    core = warehouse.core
    matched_df = core.read(core.partitions_of(keys)).join(
        keys, list(core.spec.key), "left_semi"
    )
    runs_df = (
        open_run_registry(warehouse).read().select(LOAD_ID, "source_file", "run_time")
    )
    return lookup_join(matched_df, runs_df, [LOAD_ID])


@dataclass(frozen=True)
class _LoadIdTable(Table):
    """A table that tags each merged row with the load ID for its logical date."""

    ids: Mapping[date, str]

    def merge_versions(
        self,
        rows: DataFrame,
        order_by: Sequence[str] = (),
        partitions: Collection[PartitionValue] | None = None,
        *,
        reduced: bool = False,
    ) -> None:
        super().merge_versions(
            self._stamped(rows), order_by, partitions, reduced=reduced
        )

    def _stamped(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            LOAD_ID, lit(list(self.ids.values()))[load_sequence_number(self.ids) - 1]
        )


class _RunScopedTable(_LoadIdTable):
    """A table scoped to new runs. They have no prior rows, so overwrites become appends."""

    def read(self, partitions: Iterable[PartitionValue] | None = None) -> DataFrame:
        return super().read(partitions).filter(col(LOAD_ID).isin(*self.ids.values()))

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Collection[PartitionValue],
        *,
        clustered: bool = False,
    ) -> None:
        self.append(self._stamped(rows), clustered=clustered)
