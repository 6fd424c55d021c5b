"""Whole loads: stage, validate and upsert, for one date or for many at once.

Many dates are not loaded one after another. Each step handles all of them in the same few jobs and
keeps a verdict per date, which gives the same tables as daily runs in order.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from enum import StrEnum

from pyspark.sql import DataFrame

from sluiceway.errors import BadHeaderError, ConstraintError, QualityGateError
from sluiceway.operators.calendar import date_range
from sluiceway.plans.core_load import BeforeWriteHook, UpsertResult, upsert_loads
from sluiceway.plans.staging import StagingMode, stage_deliveries
from sluiceway.plans.validation import ValidationResult, validate_loads
from sluiceway.plans.withdrawal import UndoLog
from sluiceway.sources.landing import Delivery, LandingFolder
from sluiceway.warehouse import Warehouse

log = logging.getLogger(__name__)


class Status(StrEnum):
    """How far a load got."""

    MISSING_FILE = "missing_file"
    EMPTY = "empty"
    BAD_HEADER = "bad_header"
    GATE_FAILED = "gate_failed"
    UPSERT_FAILED = "upsert_failed"
    LOADED = "loaded"


_ERRORS_BY_STATUS = {
    Status.MISSING_FILE: FileNotFoundError,
    Status.BAD_HEADER: BadHeaderError,
    Status.GATE_FAILED: QualityGateError,
    Status.UPSERT_FAILED: ConstraintError,
}


@dataclass(frozen=True)
class LoadOutcome:
    """One load's status, the cause if it failed, and the figures of the steps that ran."""

    logical_date: date
    status: Status
    cause: str | None = None
    validation: ValidationResult | None = None
    upsert: UpsertResult | None = None

    @property
    def failed(self) -> bool:
        """Whether the load needs attention. An empty file does not."""
        return self.status in _ERRORS_BY_STATUS

    def raise_if_failed(self) -> None:
        """Raise the error that matches the status."""
        if self.failed:
            raise _ERRORS_BY_STATUS[self.status](
                f"load of {self.logical_date} failed: {self.cause}"
            )


def run_daily_load(
    logical_date: date,
    landing: LandingFolder,
    warehouse: Warehouse,
    now: datetime,
    mode: StagingMode = "replace",
) -> LoadOutcome:
    """Load one date from its current file.

    Raises ``FileNotFoundError``, ``BadHeaderError``, ``QualityGateError`` or ``ConstraintError``,
    and core is then unchanged.
    """
    (outcome,) = backfill_from_files(
        logical_date, logical_date, landing, warehouse, now, mode
    )
    outcome.raise_if_failed()
    return outcome


def backfill_from_files(
    first: date,
    last: date,
    landing: LandingFolder,
    warehouse: Warehouse,
    now: datetime,
    mode: StagingMode = "replace",
) -> list[LoadOutcome]:
    """Load every date of a range from its current file. A failed date blocks no other."""
    current = landing.current(first, last)
    dates = date_range(first, last)
    loaded = load_deliveries(
        [current[d] for d in dates if d in current], warehouse, now, mode
    )
    missing = [
        _build_failed_outcome(day, Status.MISSING_FILE, f"no file in {landing.root}")
        for day in dates
        if day not in current
    ]
    return sorted(loaded + missing, key=lambda outcome: outcome.logical_date)


def backfill_from_staging(
    first: date, last: date, warehouse: Warehouse, now: datetime
) -> list[LoadOutcome]:
    """Validate and upsert the dates of a range that have staged rows, oldest first."""
    return load_staged(warehouse.staged_dates(first, last), warehouse, now)


def load_deliveries(
    deliveries: Sequence[Delivery],
    warehouse: Warehouse,
    now: datetime,
    mode: StagingMode = "replace",
    *,
    skip_empty: bool = False,
) -> list[LoadOutcome]:
    """Load each file, in the order given; a later one wins a key even if its date is older.

    A file without data rows leaves staging as it is, and whatever is staged for its date is loaded
    again, unless ``skip_empty`` is set.
    """
    outcomes = []
    for wave in split_into_batches(deliveries):
        staged = stage_deliveries(wave, warehouse.staging, now, mode)
        dates = [
            file.delivery.logical_date
            for file in staged
            if file.rows or not (file.header_problem or skip_empty)
        ]
        loaded = dict(zip(dates, load_staged(dates, warehouse, now), strict=True))
        for file in staged:
            day = file.delivery.logical_date
            if file.header_problem:
                outcomes.append(
                    _build_failed_outcome(day, Status.BAD_HEADER, file.header_problem)
                )
            else:
                outcomes.append(loaded.get(day, LoadOutcome(day, Status.EMPTY)))
    return outcomes


def load_staged(
    dates: Sequence[date],
    warehouse: Warehouse,
    now: datetime,
    before_write: BeforeWriteHook | None = None,
) -> list[LoadOutcome]:
    """Validate and upsert dates that are staged already, in the order given."""
    validations = validate_staged(dates, warehouse, now)
    return upsert_validated(
        {day: validations[day] for day in dates}, warehouse, now, before_write
    )


def validate_staged(
    dates: Sequence[date], warehouse: Warehouse, now: datetime
) -> dict[date, ValidationResult]:
    """The validation step on a warehouse's own tables."""
    tables = warehouse.staging, warehouse.master, warehouse.rejects
    return validate_loads(dates, *tables, now, warehouse.dataset)


def upsert_staged(
    dates: Sequence[date],
    warehouse: Warehouse,
    now: datetime,
    before_write: BeforeWriteHook | None = None,
) -> dict[date, UpsertResult]:
    """The upsert step on a warehouse's own tables, with entries in its undo log if it keeps one."""
    undo_log = UndoLog.if_kept(warehouse)

    def announce(stored: DataFrame, written: DataFrame) -> None:
        if undo_log:
            undo_log.record(stored, written)
        if before_write:
            before_write(stored, written)

    tables = warehouse.staging, warehouse.rejects, warehouse.core
    return upsert_loads(dates, *tables, now, warehouse.dataset, announce)


def upsert_validated(
    validations: Mapping[date, ValidationResult],
    warehouse: Warehouse,
    now: datetime,
    before_write: BeforeWriteHook | None = None,
) -> list[LoadOutcome]:
    """Upsert the loads that passed the gate, in the order given, and give every load its status."""
    passed = [day for day, validation in validations.items() if validation.passed]
    upserts = upsert_staged(passed, warehouse, now, before_write)
    return [
        _build_outcome(validation, upserts.get(day))
        for day, validation in validations.items()
    ]


def split_into_batches(deliveries: Sequence[Delivery]) -> Iterator[list[Delivery]]:
    """Split at each file whose date came before, since staging holds one load per date."""
    wave: dict[date, Delivery] = {}
    for delivery in deliveries:
        if delivery.logical_date in wave:
            yield list(wave.values())
            wave = {}
        wave[delivery.logical_date] = delivery
    if wave:
        yield list(wave.values())


def _build_outcome(
    validation: ValidationResult, upsert: UpsertResult | None
) -> LoadOutcome:
    day = validation.logical_date
    if upsert is None:
        cause = f"{validation.null_rows} of {validation.total_rows} rows lack a critical field"
        return _build_failed_outcome(day, Status.GATE_FAILED, cause, validation)
    if upsert.violations:
        cause = ", ".join(
            f"{name}={count}" for name, count in upsert.violations.items()
        )
        return _build_failed_outcome(
            day, Status.UPSERT_FAILED, cause, validation, upsert
        )
    status = Status.LOADED if validation.total_rows else Status.EMPTY
    return LoadOutcome(day, status, None, validation, upsert)


def _build_failed_outcome(
    day: date,
    status: Status,
    cause: str,
    validation: ValidationResult | None = None,
    upsert: UpsertResult | None = None,
) -> LoadOutcome:
    log.warning("load_failed logical_date=%s status=%s cause=%s", day, status, cause)
    return LoadOutcome(day, status, cause, validation, upsert)
