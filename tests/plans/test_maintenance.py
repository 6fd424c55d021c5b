"""Test the maintenance jobs that run outside the daily load. Each must be idempotent."""

from datetime import datetime

from pyspark.sql.functions import lit

from sluiceway.dataset import Field
from sluiceway.plans.loader import load_staged
from sluiceway.plans.master import sync_master
from sluiceway.plans.repairs import promote_columns, replay_rejects
from sluiceway.plans.setup import rewrite_core
from sluiceway.plans.validation import quarantine_invalid_types
from sluiceway.sources.snapshot import Snapshot
from sluiceway.warehouse import Sandbox, Warehouse
from tests.support.feeds import (
    NOW,
    make_valid_lines,
    march,
    make_device_master,
    staged_rows,
)
from tests.support.frames import count_row_occurrences, create_df

DAY = march(10)


def test_omitted_audit_timestamp_defaults_to_run_timestamp(spark):
    master = Sandbox(spark).master
    master.insert(make_device_master(spark, "S01"), NOW)
    assert master.read().collect() == [("S01", None, "inactive", NOW)]


def test_sync_master_applies_latest_change_with_run_timestamp(spark):
    master = Sandbox(spark).master
    master.insert(
        make_device_master(spark, "kept", "changed").withColumn("updated_at", lit(None))
    )
    changes = create_df(
        spark,
        [
            (1, "changed", "first", "active", datetime(2030, 1, 1)),
            (2, "changed", "second", None, None),
            (3, "", "nameless", "active", None),
        ],
        "change_id bigint, device_id string, device_name string, status string, "
        "updated_at timestamp_ntz",
    )
    expected = {
        ("kept", None, "inactive", None): 1,
        ("changed", "second", None, NOW): 1,
    }
    for _ in range(2):
        sync_master(changes, master, NOW)
        assert count_row_occurrences(master.read()) == expected


def test_replaying_orphans_is_insert_only_and_retains_rejects(spark):
    staged = staged_rows(
        spark,
        {DAY: make_valid_lines(DAY, 3, "1"), march(11): make_valid_lines(DAY, 1, "2")},
    )
    warehouse = Sandbox(spark, staging=staged)
    load_staged([DAY], warehouse, NOW)
    warehouse.master.append(make_device_master(spark, "S01"))
    load_staged([march(11)], warehouse, NOW)

    def replay():
        return count_row_occurrences(
            replay_rejects(warehouse.rejects.read(), warehouse, NOW), "outcome"
        )

    assert replay() == {"inserted": 2, "already_in_core": 1}
    assert replay() == {"already_in_core": 3}
    assert count_row_occurrences(warehouse.core.read(), "metric_value") == {1: 2, 2: 1}
    assert warehouse.rejects.read().count() == 3


def test_promotes_only_approved_columns_and_later_loads_populate_them(spark):
    lines = {DAY: make_valid_lines(DAY, 2), march(11): make_valid_lines(DAY, 1)}
    staged = staged_rows(spark, lines).selectExpr(
        "*", "string(logical_date) firmware", "'x' note"
    )
    master = make_device_master(spark, "S01")
    warehouse = Sandbox(
        spark, staging=staged.filter(staged.logical_date == DAY), master=master
    )
    evolved_dataset = promote_columns(warehouse, [Field("firmware")], NOW)
    assert "note" not in warehouse.core.read().columns

    evolved_warehouse = Warehouse(
        spark, warehouse.location, evolved_dataset, staging=staged, master=master
    )
    load_staged([march(11)], evolved_warehouse, NOW)
    assert count_row_occurrences(evolved_warehouse.core.read(), "firmware") == {
        "2024-03-10": 1,
        "2024-03-11": 1,
    }


def test_quarantine_invalid_types_is_idempotent(spark):
    # The timestamp and metric value are intentionally malformed.
    warehouse = Sandbox(
        spark, staging=staged_rows(spark, {DAY: ["S01,noon,,TEMP,warm"]})
    )
    for _ in range(2):
        quarantined = quarantine_invalid_types([DAY], warehouse, NOW).read()
        assert count_row_occurrences(quarantined, "bad_fields") == {
            "event_timestamp,metric_value": 1
        }


def test_rewrite_core_is_idempotent(spark, small_dir):
    source_df = Snapshot(spark, small_dir).core
    core = Sandbox(spark).core
    rewrite_core(source_df, core)
    rewrite_core(source_df, core)
    assert count_row_occurrences(core.read()) == count_row_occurrences(source_df)
