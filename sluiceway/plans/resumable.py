"""Resumable backfill that checkpoints its progress so a later run can continue from there."""

from collections.abc import Iterable
from dataclasses import asdict
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from sluiceway.dataset import LOGICAL_DATE
from sluiceway.plans.loader import LoadOutcome, upsert_validated, validate_staged
from sluiceway.plans.validation import VALIDATION_SCHEMA
from sluiceway.session import create_small_dataframe
from sluiceway.warehouse import TableSpec, Warehouse
from sluiceway.warehouse.layers import STAGING

DATES_PER_COMMIT = 31

VALIDATED, FINISHED = "validated", "finished"

_PROGRESS_SCHEMA = (
    f"backfill string, run_no int, step string, status string, {VALIDATION_SCHEMA}"
)


class BackfillProgress:
    """Persistent record of the steps a named backfill has completed for each date."""

    def __init__(self, warehouse: Warehouse, backfill: str) -> None:
        table_name = f"{warehouse.dataset.name}_backfill_progress"
        spec = TableSpec(table_name, StructType.fromDDL(_PROGRESS_SCHEMA))
        self._table = warehouse.table(STAGING, spec)
        self._backfill = backfill

    def read(self) -> DataFrame:
        """Return one row per date and completed step, with the run number that completed it."""
        return self._table.read().filter(col("backfill") == self._backfill)

    def record(self, run_no: int, step: str, entries: Iterable[dict]) -> None:
        """Mark a step as complete for the dates in ``entries``."""
        rows = [
            {"backfill": self._backfill, "run_no": run_no, "step": step} | e
            for e in entries
        ]
        if rows:
            progress_df = create_small_dataframe(
                self._table.spark, rows, _PROGRESS_SCHEMA
            )
            self._table.append(progress_df.hint("rebalance"))


def resume_backfill(
    name: str,
    start_date: date,
    end_date: date,
    warehouse: Warehouse,
    now: datetime,
    *,
    stop_before_upsert_of: date | None = None,
    dates_per_commit: int = DATES_PER_COMMIT,
) -> list[LoadOutcome]:
    """Load the staged dates in a range, skipping those finished by earlier runs of ``name``.

    A step is checkpointed after its tables are written. If a run crashes in between, the step is
    retried, which is idempotent: validation overwrites a date's rejects, and an upsert rewrites the
    same rows. Unfinished dates are always revalidated because they may have been restaged.
    A failed date also counts as finished. Returns the outcomes of this run's dates.

    Args:
        stop_before_upsert_of: Stop after this date's rejects are written, for example to inspect
            them before the date is upserted into core.
    """
    progress = BackfillProgress(warehouse, name)
    completed_steps = progress.read().collect()
    run_no = 1 + max((row.run_no for row in completed_steps), default=0)
    finished_dates = {
        row.logical_date for row in completed_steps if row.step == FINISHED
    }

    dates = warehouse.staged_dates(
        start_date, min(end_date, stop_before_upsert_of or end_date)
    )
    pending_dates = [day for day in dates if day not in finished_dates]
    outcomes = []
    for offset in range(0, len(pending_dates), dates_per_commit):
        batch_dates = pending_dates[offset : offset + dates_per_commit]
        validations = validate_staged(batch_dates, warehouse, now)
        progress.record(run_no, VALIDATED, map(asdict, validations.values()))

        to_upsert = {
            day: validations[day] for day in batch_dates if day != stop_before_upsert_of
        }
        loads = upsert_validated(to_upsert, warehouse, now)
        entries = (
            {LOGICAL_DATE: load.logical_date, "status": load.status.value}
            for load in loads
        )
        progress.record(run_no, FINISHED, entries)
        outcomes += loads
    return outcomes
