from datetime import date

from sluiceway.operators import task_sizes
from sluiceway.plans.resumable import resume_backfill
from sluiceway.warehouse import Sandbox
from tests.support.feeds import NOW, generate_staged_rows, march, make_device_master
from tests.support.stages import collect_stage_metrics


def test_backfill_scales_reduce_tasks_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(task_sizes, "MAX_TASK_ROWS", 100)
    staged = generate_staged_rows(
        spark, {march(1): range(1000), march(2): range(900, 1200)}
    )
    warehouse = Sandbox(spark, staging=staged, master=make_device_master(spark, "S01"))
    stages = collect_stage_metrics(
        spark, lambda: resume_backfill("all", date.min, date.max, warehouse, NOW)
    )
    assert (13, 1300) in [(stage.tasks, stage.received_rows) for stage in stages]
    assert warehouse.core.read().count() == 1200
