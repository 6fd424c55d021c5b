import pytest

from sluiceway.plans.loader import backfill_from_staging
from sluiceway.plans.resumable import FINISHED, BackfillProgress, resume_backfill
from sluiceway.warehouse import Sandbox
from tests.support.feeds import (
    NOW,
    make_valid_lines,
    march,
    make_device_master,
    staged_rows,
)
from tests.support.frames import count_row_occurrences

BACKLOG = {
    march(1): [*make_valid_lines(march(1)), "S99,2024-03-01,2024-03-01,TEMP,1"],
    march(2): [",,,,"],
    march(3): [
        *make_valid_lines(march(1), 10, "3"),
        "S99,2024-03-03,2024-03-03,TEMP,1",
    ],
    march(4): make_valid_lines(march(1), 5, "4"),
}
DATE_RANGE = march(1), march(4)


def backlog(spark):
    return Sandbox(
        spark,
        staging=staged_rows(spark, BACKLOG),
        master=make_device_master(spark, "S01"),
    )


def snapshot_tables(warehouse):
    return count_row_occurrences(warehouse.rejects.read()), count_row_occurrences(
        warehouse.core.read()
    )


def days(outcomes):
    return [outcome.logical_date.day for outcome in outcomes]


@pytest.fixture(scope="module")
def unbroken(spark):
    warehouse = backlog(spark)
    backfill_from_staging(*DATE_RANGE, warehouse, NOW)
    return snapshot_tables(warehouse)


def test_backfill_resumes_from_pending_upsert(spark, unbroken):
    warehouse = backlog(spark)
    first_run = resume_backfill(
        "march", *DATE_RANGE, warehouse, NOW, stop_before_upsert_of=march(3)
    )
    assert days(first_run) == [1, 2]
    assert warehouse.rejects.read([march(3)]).count() == 1
    assert count_row_occurrences(warehouse.core.read(), "logical_date") == {
        march(1): 20
    }

    assert days(resume_backfill("march", *DATE_RANGE, warehouse, NOW)) == [3, 4]
    assert resume_backfill("march", *DATE_RANGE, warehouse, NOW) == []
    assert snapshot_tables(warehouse) == unbroken


def test_unrecorded_upsert_is_retried_idempotently(spark, unbroken, monkeypatch):
    warehouse = backlog(spark)
    original_record = BackfillProgress.record

    def fail_after_upsert(progress, run_no, step, entries):
        if step == FINISHED:
            raise InterruptedError
        original_record(progress, run_no, step, entries)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BackfillProgress, "record", fail_after_upsert)
        resume_backfill("march", *DATE_RANGE, warehouse, NOW, dates_per_commit=3)
    assert days(resume_backfill("march", *DATE_RANGE, warehouse, NOW)) == [1, 2, 3, 4]
    assert snapshot_tables(warehouse) == unbroken


def test_restaged_date_is_revalidated_on_resume(spark):
    day = march(1)
    warehouse = Sandbox(spark, master=make_device_master(spark, "S01"))
    warehouse.staging.append(staged_rows(spark, {day: make_valid_lines(day)}))
    resume_backfill("march", *DATE_RANGE, warehouse, NOW, stop_before_upsert_of=day)

    lines_without_device_id = [
        line.removeprefix("S01") for line in make_valid_lines(day)
    ]
    warehouse.staging.replace_partitions(
        staged_rows(spark, {day: lines_without_device_id}), [day]
    )
    (outcome,) = resume_backfill("march", *DATE_RANGE, warehouse, NOW)
    assert (outcome.status, warehouse.core.read().count()) == ("gate_failed", 0)
