"""The validation step: quarantine invalid rows and evaluate the quality gate."""

import logging
from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql.types import StringType

from sluiceway.dataset import Dataset
from sluiceway.operators.calendar import in_logical_dates
from sluiceway.operators.quality import (
    flag_violations,
    apply_quality_gate,
    compute_quality_metrics,
    reject_invalid_types,
    reject_records,
)
from sluiceway.operators.schema import select_declared_columns
from sluiceway.scratch import self_contained
from sluiceway.telemetry import TELEMETRY
from sluiceway.warehouse import ExternalTable, Table, Warehouse
from sluiceway.warehouse.layers import STAGING
from sluiceway.warehouse.schemas import rejects_spec

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationResult:
    """Data quality metrics for one load. ``rejected_rows`` counts a row once per reject reason."""

    logical_date: date
    total_rows: int = 0
    null_rows: int = 0
    null_ratio: float = 0.0
    orphan_rows: int = 0
    rejected_rows: int = 0
    passed: bool = True


VALIDATION_SCHEMA = (
    "logical_date date, total_rows bigint, null_rows bigint, null_ratio double, "
    "orphan_rows bigint, rejected_rows bigint, passed boolean"
)


def validate_loads(
    dates: Collection[date],
    staging: Table | ExternalTable,
    master: Table | ExternalTable,
    rejects: Table,
    now: datetime,
    dataset: Dataset = TELEMETRY,
    max_null_ratio: float | None = None,
) -> dict[date, ValidationResult]:
    """Overwrite these dates' rejects, then evaluate each date's quality gate from the stored rows.

    Rejects from a failed load are retained for auditing, and staging is never modified. A date
    with no rows passes.

    Args:
        max_null_ratio: Quality gate threshold. Defaults to the dataset's (0.05 unless configured).
    """
    if not dates:
        return {}
    staged_df = select_declared_columns(
        staging.read().filter(in_logical_dates(dates)), dataset
    )
    with self_contained(rejects.spark):
        flagged_df = flag_violations(staged_df, master.read(), dataset)
        rejects.replace_partitions(reject_records(flagged_df, dataset, now), dates)

    metrics_df = compute_quality_metrics(staged_df, rejects.read(dates), dataset)
    threshold = dataset.max_null_ratio if max_null_ratio is None else max_null_ratio
    results = {
        row[0]: ValidationResult(**row.asDict())
        for row in apply_quality_gate(metrics_df, threshold).collect()
    }
    validations = {
        day: results.get(day, ValidationResult(day)) for day in sorted(dates)
    }
    for day, result in validations.items():
        log.info(
            "dq_metrics logical_date=%s total_rows=%d null_rows=%d null_ratio=%.4f",
            *(day, result.total_rows, result.null_rows, result.null_ratio),
        )
        log.info(
            "dq_rejections logical_date=%s rejected_rows=%d", day, result.rejected_rows
        )
    return validations


def quarantine_invalid_types(
    dates: Collection[date], warehouse: Warehouse, now: datetime
) -> Table:
    """Quarantine these dates' uncastable rows, listing the invalid fields for the source's owners.

    The records go to a separate reject table so that they do not exclude rows from an upsert.
    """
    dataset = warehouse.dataset
    spec = rejects_spec(dataset)
    schema = spec.schema.add("bad_fields", StringType())
    table_name = f"{dataset.name}_type_rejects"
    table = warehouse.table(STAGING, replace(spec, name=table_name, schema=schema))
    staged_df = warehouse.staging.read().filter(in_logical_dates(dates))
    table.replace_partitions(reject_invalid_types(staged_df, dataset, now), dates)
    return table
