"""Test a single backfill over synthetic files that each cover a different edge case."""

from datetime import datetime
from decimal import Decimal

import pytest

from sluiceway.plans.loader import Status, backfill_from_files, backfill_from_staging
from sluiceway.sources.landing import LandingFolder
from sluiceway.telemetry import TOLERANT_TELEMETRY
from sluiceway.warehouse import Sandbox
from tests.support.feeds import (
    HEADER,
    NOW,
    write_feed_file,
    make_valid_lines,
    march,
    make_device_master,
)
from tests.support.frames import count_row_occurrences

BLANK, ORPHAN = "CRITICAL_NULL", "ORPHAN_DEVICE"

# Each case: (records appended to 19 valid ones, load status, reject reasons, core row count).
CASES = {
    "sound": ([], Status.LOADED, [], 19),
    "blanks at the limit": ([",{d} 09:00:00,{d},TEMP,1"], Status.LOADED, [BLANK], 19),
    "blanks over the limit": (
        [",{d},{d},TEMP,1"] * 2,
        Status.GATE_FAILED,
        [BLANK] * 2,
        0,
    ),
    "two reasons": (["S99,,{d},TEMP,1"], Status.LOADED, [BLANK, ORPHAN], 19),
    "mostly orphans": (["S99,{d},{d},TEMP,1"] * 30, Status.LOADED, [ORPHAN] * 30, 19),
    "one space as device": ([" ,{d},{d},TEMP,1"], Status.LOADED, [ORPHAN], 19),
    "rejected twin": (["S01,{d} 08:00:00,,TEMP,1"], Status.LOADED, [BLANK], 18),
    "respelt twin": (["S01,{d}T08:00:00,,TEMP,1"], Status.LOADED, [BLANK], 19),
    "empty type": (["S01,{d},{d},,"], Status.LOADED, [], 20),
    "short record": (["S01,{d},{d}"], Status.UPSERT_FAILED, [], 0),
    "impossible date": (["S01,{d},2024-02-30,TEMP,1"], Status.UPSERT_FAILED, [], 0),
    "malformed metric": (["S01,{d},{d},TEMP,abc"], Status.UPSERT_FAILED, [], 0),
    "malformed orphan": (["S99,{d},{d},TEMP,abc"], Status.LOADED, [ORPHAN], 19),
    "two spellings": (["S01,{d}T08:00:00Z,{d},TEMP,9"], Status.UPSERT_FAILED, [], 0),
}
CASE_DATES = {case: march(number) for number, case in enumerate(CASES, start=1)}
NEW_COLUMN, REORDERED, MISSING, EMPTY, BAD_HEADER = map(march, range(15, 20))


@pytest.fixture(scope="module")
def warehouse(spark):
    return Sandbox(spark, master=make_device_master(spark, "S01"))


@pytest.fixture(scope="module", autouse=True)
def outcomes(spark, tmp_path_factory, warehouse):
    landing_dir = tmp_path_factory.mktemp("landing")
    for case, day in CASE_DATES.items():
        write_feed_file(
            landing_dir,
            day,
            make_valid_lines(day, 19) + [line.format(d=day) for line in CASES[case][0]],
        )
    write_feed_file(
        landing_dir,
        NEW_COLUMN,
        ["S01,2024-03-15,2024-03-15,TEMP,1,North"],
        f"{HEADER},Site Code",
    )
    reordered_header = "event_type,event_date,event_timestamp,device_id"
    write_feed_file(
        landing_dir, REORDERED, ["TEMP,2024-01-01,2024-03-16,S01"], reordered_header
    )
    write_feed_file(landing_dir, EMPTY, [""], f"{HEADER},never_added")
    write_feed_file(
        landing_dir,
        BAD_HEADER,
        make_valid_lines(BAD_HEADER),
        f"{HEADER},never_added,logical_date",
    )
    landing = LandingFolder(spark, str(landing_dir))
    loads = backfill_from_files(march(1), BAD_HEADER, landing, warehouse, NOW)
    return {load.logical_date: load for load in loads}


@pytest.mark.parametrize("case", CASES)
def test_validates_each_date_independently(warehouse, outcomes, case):
    _, status, reasons, core_rows = CASES[case]
    day = CASE_DATES[case]
    assert outcomes[day].status == status
    assert (
        sorted(
            count_row_occurrences(
                warehouse.rejects.read([day]), "reject_reason"
            ).elements()
        )
        == reasons
    )
    assert (
        count_row_occurrences(warehouse.core.read([day]), "logical_date")[day]
        == core_rows
    )


def test_unloadable_files_are_reported_and_leave_staging_unchanged(warehouse, outcomes):
    days = [MISSING, EMPTY, BAD_HEADER]
    assert [outcomes[day].status for day in days] == [
        "missing_file",
        "empty",
        "bad_header",
    ]
    assert [outcomes[day].failed for day in days] == [True, False, True]
    assert warehouse.staging.read(days).isEmpty()
    assert "never_added" not in warehouse.staging.read().columns


def test_failed_load_reports_cause(outcomes):
    assert (
        outcomes[CASE_DATES["blanks over the limit"]].cause
        == "2 of 21 rows lack a critical field"
    )
    assert outcomes[CASE_DATES["short record"]].cause == "null_event_type=1"
    assert outcomes[CASE_DATES["impossible date"]].cause == "malformed_event_date=1"
    assert outcomes[CASE_DATES["two spellings"]].cause == "repeated_keys=1"


def test_new_column_is_added_only_to_staging(warehouse):
    assert set(count_row_occurrences(warehouse.staging.read(), "Site Code")) == {
        None,
        "North",
    }
    assert (
        "Site Code"
        not in warehouse.rejects.read().columns + warehouse.core.read().columns
    )


def test_maps_columns_by_name_and_populates_audit_columns(warehouse):
    day = datetime(2024, 1, 1).date()
    expected_row = ("S01", datetime(2024, 3, 16), day, "TEMP", None, REORDERED, NOW)
    assert warehouse.core.read([REORDERED]).collect() == [expected_row]
    (staged,) = warehouse.staging.read([REORDERED]).collect()
    assert staged.ingestion_ts == NOW
    assert staged.source_file.endswith("/telemetry_2024-03-16.csv")
    assert set(count_row_occurrences(warehouse.rejects.read(), "rejected_at")) == {NOW}


def test_tolerant_load_fails_only_on_quality_gate(spark, warehouse):
    staged = warehouse.staging.read()
    master = warehouse.master.read()
    tolerant = Sandbox(spark, TOLERANT_TELEMETRY, staging=staged, master=master)
    loads = backfill_from_staging(march(1), march(31), tolerant, NOW)
    assert [load.logical_date for load in loads if load.failed] == [
        CASE_DATES["blanks over the limit"]
    ]
    assert (
        count_row_occurrences(tolerant.rejects.read(), "reject_reason")["INVALID_TYPE"]
        == 3
    )
    deduped = tolerant.core.read([CASE_DATES["two spellings"]])
    assert count_row_occurrences(deduped, "metric_value") == {Decimal("1.5"): 18, 9: 1}
