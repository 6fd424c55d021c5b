"""Test that load cost scales with the changed data, not with the core table's history."""

import re
from datetime import date, datetime
from pathlib import Path

from sluiceway.curated.refresh import build_mart, load_and_refresh
from sluiceway.operators.calendar import prune_to_matching_days
from sluiceway.operators.quality import exclude_rejected
from sluiceway.operators.schema import add_lineage
from sluiceway.plans.loader import load_staged, run_daily_load
from sluiceway.plans.order_lines import ORDER_LINES
from sluiceway.sources.landing import LandingFolder
from sluiceway.sources.snapshot import Snapshot
from sluiceway.warehouse import Warehouse
from sluiceway.warehouse.census import PartitionRowCounts
from tests.support.feeds import (
    HEADER,
    NOW,
    write_feed_file,
    make_valid_lines,
    march,
    make_device_master,
    staged_rows,
)
from tests.support.frames import count_row_occurrences, create_df, get_physical_plan


def list_partition_files(warehouse_dir, partition):
    return set(warehouse_dir.rglob(f"{partition}/*.parquet"))


def backlog(spark, warehouse_dir, lines_by_date):
    staged = staged_rows(spark, lines_by_date)
    return Warehouse(
        spark,
        str(warehouse_dir),
        staging=staged,
        master=make_device_master(spark, "S01"),
    )


def test_load_and_mart_refresh_skip_unrelated_partitions(spark, tmp_path):
    warehouse = backlog(
        spark, tmp_path, {march(n): make_valid_lines(march(n), n) for n in (1, 2)}
    )
    mart = build_mart(warehouse)
    load_and_refresh(march(1), warehouse, NOW)
    for file in list_partition_files(tmp_path, f"key_date={march(1)}"):
        file.write_bytes(b"corrupted on purpose")

    assert load_and_refresh(march(2), warehouse, NOW) == [march(2)]
    assert count_row_occurrences(mart.read(), "event_date", "readings") == {
        (march(1), 1): 1,
        (march(2), 2): 1,
    }
    warehouse.core.append(warehouse.core.read([march(2)]).replace("S01", "S02"))
    assert PartitionRowCounts.of(warehouse.core, "logical_date").rows_on(march(2)) == 4


def test_appends_late_rows_and_rewrites_only_updated_partitions(spark, tmp_path):
    initial = make_valid_lines(march(1), 3) + make_valid_lines(march(2), 3)
    late = make_valid_lines(march(1), 4, "7")[3:]
    corrected = make_valid_lines(march(2), 1, "8")
    warehouse = backlog(
        spark, tmp_path, {march(2): initial, march(3): late + corrected}
    )
    load_staged([march(2)], warehouse, NOW)
    files_before = list_partition_files(tmp_path, f"key_date={march(1)}")

    (load,) = load_staged([march(3)], warehouse, NOW)
    assert (load.upsert.core_before, load.upsert.core_after) == (0, 2)
    assert count_row_occurrences(warehouse.core.read(), "metric_value") == {
        1.5: 5,
        7: 1,
        8: 1,
    }
    assert set() < files_before < list_partition_files(tmp_path, f"key_date={march(1)}")


def test_load_without_time_key_leaves_other_key_ranges_untouched(spark, tmp_path):
    def load_orders(*order_keys):
        values = ((order_key, 1, NOW, 1, 1.0, 1.0) for order_key in order_keys)
        schema = ", ".join(
            f"{f.name} {f.core_type.simpleString()}" for f in ORDER_LINES.fields
        )
        lines = add_lineage(create_df(spark, values, schema), march(1), "file", NOW)
        master = lines.selectExpr("l_orderkey AS o_orderkey")
        warehouse = Warehouse(
            spark, str(tmp_path), ORDER_LINES, staging=lines, master=master
        )
        load_staged([march(1)], warehouse, NOW)
        return warehouse.core.read().count(), list_partition_files(
            tmp_path, "key_range=0"
        )

    _, files_before = load_orders(1, 10**9)
    assert files_before
    assert load_orders(10**9, 10**9 + 1) == (3, files_before)


def test_exclude_rejected_does_not_shuffle_unmatched_rows(spark, no_broadcast):
    df = spark.range(0, 2000, 1, 2).selectExpr(
        "DATE '2024-03-01' AS logical_date", "id"
    )
    valid_df = exclude_rejected(df, df.filter("id % 100 = 0"), ["id"])
    partition_counts = count_row_occurrences(
        valid_df.selectExpr("id DIV 1000", "spark_partition_id()")
    )
    assert partition_counts == {(0, 0): 990, (1, 1): 990}


def test_date_pruning_filter_is_pushed_down_to_scan(spark, small_dir):
    core = Snapshot(spark, small_dir).core
    days = [date.min, date(2025, 2, 5), date(2025, 2, 6), date(2025, 2, 9), date.max]
    batch = create_df(
        spark, ((f"{day} 12:00:00",) for day in days), "event_timestamp string"
    )
    pruned = prune_to_matching_days(core, batch, "event_timestamp")
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(event_timestamp",
        get_physical_plan(pruned),
    )
    timestamps = count_row_occurrences(core, "event_timestamp").elements()
    assert pruned.count() == sum(datetime.date(ts) in days for ts in timestamps) > 0


def test_daily_load_leaves_no_files_in_checkpoint_dir(spark, tmp_path, no_broadcast):
    lines = [f'{line},"two\nlines"' for line in make_valid_lines(march(1))]
    write_feed_file(
        tmp_path / "in",
        march(1),
        [*lines, "S99,2024-03-01,2024-03-01,T,1"],
        f"{HEADER},note",
    )
    warehouse = Warehouse(
        spark, str(tmp_path / "lake"), master=make_device_master(spark, "S01")
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(checkpoint_dir.glob("*/*"))
    load = run_daily_load(
        march(1), LandingFolder(spark, str(tmp_path / "in")), warehouse, NOW
    )
    assert load.upsert.core_after == 20
    assert set(checkpoint_dir.glob("*/*")) == files_before
