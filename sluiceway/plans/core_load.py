"""The upsert step: cast the non-rejected rows of validated loads and merge them into core."""

import logging
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sluiceway.dataset import LOGICAL_DATE, Dataset
from sluiceway.functions.clock import timestamp_ntz_literal
from sluiceway.functions.text import column
from sluiceway.operators.calendar import in_logical_dates, load_sequence_number
from sluiceway.operators.constraints import (
    SOURCE_ROWS,
    build_core_candidates,
    fatal_violation_names,
    count_load_violations,
)
from sluiceway.operators.quality import exclude_rejected
from sluiceway.operators.schema import select_declared_columns
from sluiceway.operators.task_sizes import estimate_task_count
from sluiceway.scratch import materialized
from sluiceway.session import run_in_background
from sluiceway.telemetry import TELEMETRY
from sluiceway.warehouse import ExternalTable, Table
from sluiceway.warehouse.census import PartitionRowCounts
from sluiceway.warehouse.table import PartitionValue

log = logging.getLogger(__name__)

BeforeWriteHook = Callable[[DataFrame, DataFrame], None]

LOAD_SEQUENCE = "_turn"


@dataclass(frozen=True)
class UpsertResult:
    """The result of upserting one load.

    Attributes:
        violations: Violation counts by constraint. If there are any, the load wrote nothing.
        core_before: Number of core rows with the load's logical date before the run.
        core_after: The same count after the run. Updates also move rows from other logical
            dates, so the difference is not the number of inserted keys.
    """

    survivor_rows: int
    violations: dict[str, int]
    core_before: int
    core_after: int


@dataclass
class _ConstraintCheck:
    """Constraint violations and target core partitions for a load's non-rejected rows."""

    survivor_rows: int = 0
    violations: Counter[str] = field(default_factory=Counter)
    partitions: set[PartitionValue] = field(default_factory=set)


def upsert_loads(
    dates: Sequence[date],
    staging: Table | ExternalTable,
    rejects: Table,
    core: Table,
    now: datetime,
    dataset: Dataset = TELEMETRY,
    before_write: BeforeWriteHook | None = None,
) -> dict[date, UpsertResult]:
    """Merge these loads into core, with the same result as one run per date in the order given.

    Rows are excluded based on the current reject table. Each load is checked independently before
    any write; a load that violates a constraint is skipped without blocking the others. The rest
    are written to core in a single merge that reads only the affected partitions.

    Args:
        before_write: Called with the existing rows of the affected partitions and the rows about
            to be written, while core is still unchanged.
    """
    if not dates:
        return {}
    staged_df = select_declared_columns(
        staging.read().filter(in_logical_dates(dates)), dataset
    )
    accepted_df = exclude_rejected(staged_df, rejects.read(dates), dataset.key)
    core.recover()
    counts_future = run_in_background(
        core.spark, lambda: PartitionRowCounts.of(core, LOGICAL_DATE)
    )
    with materialized(
        build_core_candidates(accepted_df, dataset, estimate_task_count(staged_df))
    ) as candidates_df:
        checks = _check(candidates_df, dates, core, dataset)
        counts_before = counts_after = counts_future.result()
        if valid_dates := [day for day in dates if not checks[day].violations]:
            affected_partitions = {
                partition for day in valid_dates for partition in checks[day].partitions
            }
            updates_df = to_core_rows(candidates_df, valid_dates, now, dataset)
            if before_write:
                before_write(core.read(affected_partitions), updates_df)
            core.merge_versions(updates_df, [LOAD_SEQUENCE], affected_partitions)
            counts_after = PartitionRowCounts.of(
                core, LOGICAL_DATE, affected_partitions
            )

    results = {}
    for day, check in checks.items():
        counts = counts_before.rows_on(day), counts_after.rows_on(day)
        results[day] = UpsertResult(
            check.survivor_rows, dict(check.violations), *counts
        )
        if not check.violations:
            log.info(
                "core_upsert_complete logical_date=%s before_count=%d after_count=%d",
                *(day, *counts),
            )
    return results


def to_core_rows(
    candidates_df: DataFrame, dates: Sequence[date], now: datetime, dataset: Dataset
) -> DataFrame:
    """Build the core rows for these loads, each tagged with its load sequence number."""
    count_columns = (
        [col(SOURCE_ROWS).alias(dataset.count_column)] if dataset.count_column else []
    )
    return candidates_df.filter(in_logical_dates(dates)).select(
        *map(column, dataset.field_names),
        *count_columns,
        LOGICAL_DATE,
        timestamp_ntz_literal(now).alias("updated_at"),
        load_sequence_number(dates).alias(LOAD_SEQUENCE),
    )


def _check(
    candidates_df: DataFrame, dates: Sequence[date], core: Table, dataset: Dataset
) -> dict[date, _ConstraintCheck]:
    checks = {day: _ConstraintCheck() for day in dates}
    partition = core.spec.partitioning.value().alias("partition")
    for row in count_load_violations(candidates_df, dataset, partition).collect():
        check = checks[row[LOGICAL_DATE]]
        check.survivor_rows += row.survivor_rows
        check.violations += Counter(
            {name: row[name] for name in fatal_violation_names(dataset)}
        )
        check.partitions.add(row.partition)
    return checks
