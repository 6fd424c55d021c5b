"""Core table maintenance outside the daily load: replaying rejects and promoting new columns."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from sluiceway.dataset import LOGICAL_DATE, Dataset, Field
from sluiceway.errors import LoadError
from sluiceway.functions.clock import timestamp_ntz_literal
from sluiceway.operators.merge import dedup_latest
from sluiceway.operators.quality import drop_orphans
from sluiceway.operators.schema import (
    select_declared_columns,
    schema_diff,
    select_valid_rows,
)
from sluiceway.scratch import materialize, self_contained
from sluiceway.telemetry import VERSION_ORDER
from sluiceway.warehouse import Warehouse


def replay_rejects(
    rejects: DataFrame,
    warehouse: Warehouse,
    now: datetime,
    order_by: Sequence[str] = VERSION_ORDER,
) -> DataFrame:
    """Insert quarantined orphan rows whose foreign key now exists in the master table.

    Existing core rows are never overwritten, so the write is append-only and rewrites no partition.
    Reject records are retained for auditing. Returns the latest record per key by ``order_by``, with
    its ``outcome`` ('inserted' or 'already_in_core') and the key's ``reject_records`` count.
    """
    dataset, core = warehouse.dataset, warehouse.core
    orphans_df = rejects.filter(
        col("reject_reason") == dataset.master.reject_reason
    ).select(*dataset.field_names, LOGICAL_DATE, "ingestion_ts")
    valid_df = select_valid_rows(
        drop_orphans(orphans_df, warehouse.master.read(), dataset), dataset
    )
    latest_df = dedup_latest(valid_df, dataset.key, order_by, "reject_records")
    latest_df = materialize(latest_df, "orphans")

    keys = list(dataset.key)
    # Core is the large side, so filter it to the candidate keys before the outer join.
    existing_df = core.read(core.partitions_of(latest_df)).join(
        latest_df, keys, "left_semi"
    )
    existing_keys_df = existing_df.select(
        *keys, lit("already_in_core").alias("outcome")
    )
    outcomes_df = latest_df.join(existing_keys_df, keys, "left").fillna(
        {"outcome": "inserted"}
    )
    outcomes_df = materialize(outcomes_df, "replay")
    inserts_df = outcomes_df.filter(col("outcome") == "inserted")
    core.append(inserts_df.withColumn("updated_at", timestamp_ntz_literal(now)))
    return outcomes_df.select(
        *dataset.field_names, LOGICAL_DATE, "outcome", "reject_records"
    )


def promote_columns(
    warehouse: Warehouse,
    fields: Sequence[Field],
    now: datetime,
    order_by: Sequence[str] = VERSION_ORDER,
) -> Dataset:
    """Add approved staging columns to the core schema and backfill them from the staged rows.

    Keeps the latest valid row per key, ordered by ``order_by`` and then by the new columns. The
    quality gate is not applied. Blank or uncastable values in the new columns become null without
    rejecting the row. Columns not listed in ``fields`` remain in staging only.

    The promotion is persisted with the core table, so later loads also populate the columns.
    Returns the dataset with the added fields.
    """
    if missing := schema_diff(
        (field.name for field in fields), warehouse.staging.read().columns
    ):
        raise LoadError(f"staging has no columns named {missing}")
    warehouse.promote(fields)
    dataset = warehouse.dataset
    staged_df = select_declared_columns(warehouse.staging.read(), dataset).drop(
        "source_file"
    )
    with self_contained(warehouse.spark):
        valid_df = select_valid_rows(
            drop_orphans(staged_df, warehouse.master.read(), dataset), dataset
        )
        latest_df = dedup_latest(
            valid_df, dataset.key, [*order_by, *(field.name for field in fields)]
        )
        promoted_df = materialize(latest_df.drop("ingestion_ts"), "promoted")
        warehouse.core.merge_versions(
            promoted_df.withColumn("updated_at", timestamp_ntz_literal(now))
        )
    return dataset
