"""Streaming versions of the row-level load steps: upsert, quarantine and deduplication."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, lit, xxhash64
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from sluiceway.dataset import LOGICAL_DATE
from sluiceway.functions.clock import timestamp_ntz_literal
from sluiceway.operators.merge import dedup_latest, time_keys_first
from sluiceway.operators.quality import drop_orphans, flag_violations, reject_records
from sluiceway.operators.schema import select_valid_rows
from sluiceway.operators.skew import HotKeys, apply_with_skew_split
from sluiceway.operators.task_sizes import estimate_task_count
from sluiceway.scratch import workspace
from sluiceway.session import run_concurrently
from sluiceway.streaming.runner import drain
from sluiceway.telemetry import VERSION_ORDER
from sluiceway.warehouse import Partitioning, Table, TableSpec, Warehouse
from sluiceway.warehouse.layers import STAGING
from sluiceway.warehouse.schemas import BY_LOAD, rejects_spec

BY_BATCH = Partitioning("batch_id", "bigint")


def upsert_stream(staged_df: DataFrame, warehouse: Warehouse, now: datetime) -> Table:
    """Upsert each batch's valid rows from registered devices into core and return the core table.

    Existing and incoming rows are ranked by the same version order, which is why core also stores
    ``ingestion_ts``. The latest version is kept regardless of arrival order, and replaying a batch
    is idempotent.
    """
    dataset, core = warehouse.dataset, warehouse.core
    core.add_columns([StructField("ingestion_ts", TimestampNTZType())])

    def dedup_versions(versions_df: DataFrame, hot_keys: HotKeys) -> DataFrame:
        if not hot_keys.hashes:
            # A single shuffle co-locates each key's versions and clusters rows by day for writing.
            range_cols = time_keys_first(versions_df, dataset.key)
            versions_df = versions_df.repartitionByRange(
                estimate_task_count(versions_df), *range_cols
            )
        return dedup_latest(versions_df, dataset.key, VERSION_ORDER)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        valid_df = select_valid_rows(
            drop_orphans(batch_df, warehouse.master.read(), dataset), dataset
        )
        with workspace(warehouse.spark) as materialize:
            latest_df = materialize(
                apply_with_skew_split(
                    materialize(valid_df), dataset.key, dedup_versions
                )
            )
            updates_df = latest_df.withColumn("updated_at", timestamp_ntz_literal(now))
            core.merge_versions(updates_df, VERSION_ORDER, reduced=True)

    drain(staged_df.drop("source_file"), "core_upsert", warehouse, upsert_batch)
    return core


def quarantine_stream(
    staged_df: DataFrame, warehouse: Warehouse, now: datetime
) -> tuple[Table, Table]:
    """Route each row to the rejects table or the accepted table, and return both tables.

    Each batch writes its own partition in both tables, so a replayed batch just overwrites it.
    """
    dataset = warehouse.dataset
    rejects = _open_batch_partitioned_table(
        warehouse, "rejects", rejects_spec(dataset).schema
    )
    accepted = _open_batch_partitioned_table(warehouse, "accepted", staged_df.schema)

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        flagged_df = flag_violations(batch_df, warehouse.master.read(), dataset)
        run_concurrently(
            warehouse.spark,
            lambda: _write_batch(
                rejects, reject_records(flagged_df, dataset, now), batch_id
            ),
            lambda: _write_batch(
                accepted, flagged_df.filter(~col("is_rejected")), batch_id
            ),
        )

    drain(staged_df, "quarantine", warehouse, route_batch)
    return rejects, accepted


def dedup_stream(staged_df: DataFrame, warehouse: Warehouse) -> Table:
    """Deduplicate each load's rows across batches, append them to a table and return it.

    The target table serves as the deduplication state; without a watermark, a state store would
    grow without bound. Only the load partitions in the batch are read, and they are first filtered
    by the batch's row hashes, so a small batch does not shuffle a large load.
    """
    dataset = warehouse.dataset
    source_df = staged_df.select(*dataset.field_names, LOGICAL_DATE)
    target = warehouse.table(
        STAGING, TableSpec(f"{dataset.name}_distinct", source_df.schema, (), BY_LOAD)
    )
    row_hash = xxhash64(*source_df.columns)

    def append_new_rows(batch_df: DataFrame, _batch_id: int) -> None:
        batch_hashes_df = batch_df.select(row_hash.alias("_hash")).distinct()
        existing_df = (
            target.read(target.partitions_of(batch_df))
            .join(batch_hashes_df, row_hash == col("_hash"), "left_semi")
            .withColumn("_new", lit(False))
        )
        combined_df = batch_df.withColumn("_new", lit(True)).unionByName(existing_df)
        new_df = (
            combined_df.groupBy(*source_df.columns)
            .agg(bool_and("_new").alias("_new"))
            .filter("_new")
        )
        target.append(new_df)

    drain(source_df, "dedup", warehouse, append_new_rows)
    return target


def _open_batch_partitioned_table(
    warehouse: Warehouse, suffix: str, schema: StructType
) -> Table:
    name = f"{warehouse.dataset.name}_stream_{suffix}"
    table_schema = StructType([*schema, StructField(BY_BATCH.column, LongType())])
    return warehouse.table(
        STAGING, TableSpec(name, table_schema, partitioning=BY_BATCH)
    )


def _write_batch(table: Table, df: DataFrame, batch_id: int) -> None:
    output_df = df.withColumn(BY_BATCH.column, lit(batch_id))
    table.replace_partitions(output_df, [batch_id], clustered=True)
