"""Specs for a dataset's staging, rejects, master and core tables."""

from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from sluiceway.dataset import LOGICAL_DATE, Dataset
from sluiceway.warehouse.table import UNPARTITIONED, Partitioning, TableSpec

BY_LOAD = Partitioning(LOGICAL_DATE)


def staging_spec(dataset: Dataset) -> TableSpec:
    """Return the staging table spec: raw rows with lineage, no key and an evolving schema."""
    schema = _staged_fields(dataset, lineage_required=True)
    for name in dataset.staging_only:
        schema.add(name, StringType())
    return TableSpec(f"{dataset.name}_raw", schema, partitioning=BY_LOAD)


def rejects_spec(dataset: Dataset) -> TableSpec:
    """Return the quarantine table spec: one record per rejected row and reason."""
    schema = (
        _staged_fields(dataset, lineage_required=False)
        .add("reject_reason", StringType(), nullable=False)
        .add("rejected_at", TimestampNTZType(), nullable=False)
    )
    return TableSpec(
        f"{dataset.name}_rejects", schema, (), BY_LOAD, audit_column="rejected_at"
    )


def master_spec(dataset: Dataset) -> TableSpec:
    """Return the master table spec: one row per registered entity."""
    master = dataset.master
    return TableSpec(
        master.name, master.schema, (master.key,), audit_column="updated_at"
    )


def core_spec(dataset: Dataset) -> TableSpec:
    """Return the core table spec: one typed row per key, with the logical date that last wrote it.

    The partition value is derived from a key column. An update can change any non-key column, so
    partitioning by one of those could leave the same key in two partitions.
    """
    schema = StructType()
    for field in dataset.fields:
        schema.add(
            field.name, field.core_type, nullable=field.name not in dataset.required
        )
    if dataset.count_column:
        schema.add(dataset.count_column, LongType())
    schema.add(LOGICAL_DATE, DateType(), nullable=False)
    schema.add("updated_at", TimestampNTZType(), nullable=False)
    partitioning = UNPARTITIONED
    if dataset.partition_by_day_of:
        partitioning = Partitioning.by_day_of(dataset.partition_by_day_of)
    elif dataset.partition_by_range_of:
        partitioning = Partitioning.by_range_of(*dataset.partition_by_range_of)
    return TableSpec(
        dataset.name, schema, dataset.key, partitioning, audit_column="updated_at"
    )


def _staged_fields(dataset: Dataset, lineage_required: bool) -> StructType:
    return (
        StructType(
            [StructField(field.name, field.staged_type) for field in dataset.fields]
        )
        .add(LOGICAL_DATE, DateType(), nullable=False)
        .add("ingestion_ts", TimestampNTZType(), nullable=not lineage_required)
        .add("source_file", StringType(), nullable=not lineage_required)
    )
