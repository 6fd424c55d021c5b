from sluiceway.streaming.inbox import read_inbox
from sluiceway.streaming.loading import upsert_stream
from sluiceway.warehouse import Sandbox
from tests.support.feeds import NOW, generate_staged_rows, march, make_device_master
from tests.support.frames import count_row_occurrences
from tests.support.stages import collect_stage_metrics


def upsert_and_collect_stages(df, inbox_dir, warehouse):
    df.write.parquet(str(inbox_dir), mode="append")
    inbox = read_inbox(warehouse.spark, str(inbox_dir), files_per_batch=99)
    return collect_stage_metrics(
        warehouse.spark, lambda: upsert_stream(inbox, warehouse, NOW)
    )


def test_rows_with_new_keys_are_shuffled_once(spark, tmp_path):
    warehouse = Sandbox(spark, master=make_device_master(spark, "S01"))
    for day, seconds in {
        march(1): range(20_000),
        march(2): range(19_990, 39_990),
    }.items():
        stages = upsert_and_collect_stages(
            generate_staged_rows(spark, {day: seconds}), tmp_path, warehouse
        )
        assert sum(stage.shuffled_bytes > 20_000 * 40 for stage in stages) == 1
    assert count_row_occurrences(warehouse.core.read(), "metric_value") == {
        1: 19_990,
        2: 20_000,
    }


def test_readings_are_deduplicated_before_shuffle(spark, tmp_path):
    warehouse = Sandbox(spark, master=make_device_master(spark, "S01"))
    staged = generate_staged_rows(spark, {march(1): range(10), march(2): range(1)})
    duplicates = (
        staged.filter("metric_value = '2'").crossJoin(spark.range(5000)).drop("id")
    )
    stages = upsert_and_collect_stages(staged.union(duplicates), tmp_path, warehouse)
    assert max(stage.shuffled_rows for stage in stages) < 100
    assert count_row_occurrences(warehouse.core.read(), "metric_value") == {1: 9, 2: 1}
