import pytest

from sluiceway.errors import LoadError
from sluiceway.plans.loader import load_staged
from sluiceway.plans.withdrawal import UndoLog, roll_back_load
from sluiceway.warehouse import Sandbox
from tests.support.feeds import (
    NOW,
    make_valid_lines,
    generate_staged_rows,
    march,
    make_device_master,
    staged_rows,
)
from tests.support.frames import count_row_occurrences
from tests.support.stages import collect_stage_metrics


def test_loads_can_be_rolled_back_in_any_order(spark):
    minutes_by_day = {1: [0, 1], 2: [1, 2, 3], 3: [0, 1, 2, 4]}
    loads = {
        march(day): [
            make_valid_lines(march(1), 5, str(day))[minute] for minute in minutes
        ]
        for day, minutes in minutes_by_day.items()
    }
    warehouse = Sandbox(
        spark,
        staging=staged_rows(spark, loads),
        master=make_device_master(spark, "S01"),
    )

    def roll_back(day):
        outcomes = roll_back_load(march(day), warehouse).collect()
        stored = count_row_occurrences(
            warehouse.core.read().selectExpr("minute(event_timestamp)", "metric_value")
        )
        return {row.event_timestamp.minute: row.outcome for row in outcomes}, sorted(
            stored.elements()
        )

    load_staged([march(1)], warehouse, NOW)
    with pytest.raises(LoadError, match="no undo log"):
        roll_back(1)
    UndoLog(warehouse)
    load_staged([march(2), march(3)], warehouse, NOW)
    load_staged([march(3)], warehouse, NOW)

    assert roll_back(2) == (
        {1: "kept", 2: "kept", 3: "deleted"},
        [(0, 3), (1, 3), (2, 3), (4, 3)],
    )
    expected_outcomes = {0: "restored", 1: "restored", 2: "deleted", 4: "deleted"}
    assert roll_back(3) == roll_back(3) == (expected_outcomes, [(0, 1), (1, 1)])


def test_rollback_shuffles_only_keys_of_target_load(spark, no_broadcast):
    staged = generate_staged_rows(
        spark, {march(1): range(20), march(2): range(10, 10_010)}
    )
    warehouse = Sandbox(spark, staging=staged, master=make_device_master(spark, "S01"))
    UndoLog(warehouse)
    load_staged([march(1), march(2)], warehouse, NOW)

    def roll_back():
        assert count_row_occurrences(
            roll_back_load(march(1), warehouse), "outcome"
        ) == {"deleted": 10, "kept": 10}

    assert (
        sum(stage.shuffled_rows for stage in collect_stage_metrics(spark, roll_back))
        < 1000
    )
    assert count_row_occurrences(warehouse.core.read(), "metric_value") == {2: 10_000}
