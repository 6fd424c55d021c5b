"""Tests for reruns and consecutive loads against the same warehouse."""

import logging
from decimal import Decimal

import pytest

from sluiceway.errors import BadHeaderError, ConstraintError, QualityGateError
from sluiceway.monitoring.logs import parse_run_metrics
from sluiceway.plans.loader import backfill_from_files, run_daily_load
from sluiceway.sources.landing import LandingFolder
from sluiceway.warehouse import Sandbox
from tests.support.feeds import (
    NOW,
    write_feed_file,
    make_valid_lines,
    march,
    make_device_master,
)
from tests.support.frames import count_row_occurrences, create_df

DAY, NEXT_DAY = march(10), march(11)
ORPHAN_LINE = "S99,2024-03-10,2024-03-10,TEMP,1"


@pytest.fixture
def warehouse(spark):
    return Sandbox(spark, master=make_device_master(spark, "S01"))


@pytest.fixture
def load(spark, tmp_path, warehouse):
    def write_and_load(day, lines, mode="replace"):
        write_feed_file(tmp_path, day, lines)
        return run_daily_load(
            day, LandingFolder(spark, str(tmp_path)), warehouse, NOW, mode
        )

    return write_and_load


def snapshot_tables(warehouse):
    return [
        count_row_occurrences(table.read())
        for table in (warehouse.staging, warehouse.rejects, warehouse.core)
    ]


def test_rerun_is_idempotent(warehouse, load):
    first_run = load(DAY, [*make_valid_lines(DAY), ORPHAN_LINE])
    first_snapshot = snapshot_tables(warehouse)
    second_run = load(DAY, [*make_valid_lines(DAY), ORPHAN_LINE])
    assert snapshot_tables(warehouse) == first_snapshot
    assert [row_counts.total() for row_counts in first_snapshot] == [21, 1, 20]
    assert (first_run.upsert.core_before, first_run.upsert.core_after) == (0, 20)
    assert (second_run.upsert.core_before, second_run.upsert.core_after) == (20, 20)


def test_appending_file_twice_fails_on_duplicate_keys(warehouse, load):
    load(DAY, make_valid_lines(DAY), "append")
    with pytest.raises(ConstraintError, match="repeated_keys=20"):
        load(DAY, make_valid_lines(DAY, value="9"), "append")
    assert warehouse.staging.read().count() == 40
    assert count_row_occurrences(warehouse.core.read(), "metric_value") == {
        Decimal("1.5"): 20
    }


def test_corrected_file_clears_rejects_for_its_date_only(warehouse, load):
    for day in (DAY, NEXT_DAY):
        with pytest.raises(QualityGateError):
            load(day, [f"S01,{day} 08:00:00,,TEMP,1"])
    assert warehouse.core.read().isEmpty()
    assert load(DAY, make_valid_lines(DAY)).upsert.core_after == 20
    assert count_row_occurrences(warehouse.rejects.read(), "logical_date") == {
        NEXT_DAY: 1
    }


def test_upsert_is_last_write_wins_and_never_deletes(warehouse, load):
    def snapshot_core():
        return count_row_occurrences(
            warehouse.core.read(), "event_date", "metric_value", "logical_date"
        )

    load(DAY, make_valid_lines(DAY, 2, "7"))
    load(NEXT_DAY, [f"S01,{DAY} 08:00:00,{NEXT_DAY},TEMP,"])
    assert snapshot_core() == {(DAY, 7, DAY): 1, (NEXT_DAY, None, NEXT_DAY): 1}
    rerun = load(DAY, make_valid_lines(DAY, 1, "7"))
    assert snapshot_core() == {(DAY, 7, DAY): 2}
    assert (rerun.upsert.core_before, rerun.upsert.core_after) == (1, 2)


def test_empty_file_reloads_previously_staged_rows(load):
    load(DAY, make_valid_lines(DAY))
    assert load(DAY, []).upsert.survivor_rows == 20


def test_missing_file_or_bad_header_raises(spark, tmp_path, warehouse):
    landing = LandingFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        run_daily_load(DAY, landing, warehouse, NOW)
    write_feed_file(tmp_path, DAY, ["1,2"], "a,A")
    with pytest.raises(BadHeaderError):
        run_daily_load(DAY, landing, warehouse, NOW)


def test_run_metrics_are_parsed_from_load_logs(spark, load, caplog):
    with caplog.at_level(logging.INFO, "sluiceway"):
        load(DAY, [*make_valid_lines(DAY), ORPHAN_LINE, ",,,,"])
    log_rows = ((1, NOW, message) for message in caplog.messages)
    logs = create_df(
        spark, log_rows, "attempt_id int, logged_at timestamp_ntz, message string"
    )
    runs = create_df(spark, [(1, "telemetry")], "attempt_id int, feed_name string")
    assert parse_run_metrics(logs, runs).collect() == [
        ("telemetry", DAY, 22, 22, 1, 2, 0, 20)
    ]
