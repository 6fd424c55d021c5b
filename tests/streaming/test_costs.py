"""Tests for a micro-batch's shuffle volume relative to the rows it changes."""

from sluiceway.plans.loader import load_staged
from sluiceway.sources.landing import LandingFolder
from sluiceway.streaming.catchup import load_new_files
from sluiceway.warehouse import Sandbox, Warehouse
from tests.support.feeds import (
    NOW,
    write_feed_file,
    generate_staged_rows,
    march,
    make_device_master,
)
from tests.support.frames import count_row_occurrences, configured
from tests.support.stages import collect_stage_metrics


def test_single_row_update_shuffles_only_hashes_of_existing_keys(spark, tmp_path):
    staged = generate_staged_rows(spark, {march(1): range(20_000)})
    master = make_device_master(spark, "S01")
    seeded_warehouse = Sandbox(spark, staging=staged, master=master)
    load_staged([march(1)], seeded_warehouse, NOW)
    write_feed_file(tmp_path, march(2), [",".join([*staged.first()[:4], "7"])])
    warehouse = Warehouse(spark, seeded_warehouse.location, master=master)

    landing = LandingFolder(spark, str(tmp_path))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        stages = collect_stage_metrics(
            spark, lambda: load_new_files(landing, warehouse, NOW)
        )
    assert sum(stage.shuffled_bytes for stage in stages) < 20_000 * 25
    assert count_row_occurrences(warehouse.core.read(), "metric_value") == {
        1: 19_999,
        7: 1,
    }
