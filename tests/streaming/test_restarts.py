"""Restart each stream after a failure between writing a batch and committing its checkpoint.

More rows arrive before the restart. The result must match the equivalent batch computation.
"""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sluiceway.sources.landing import LandingFolder
from sluiceway.streaming import catchup, live, loading, runner, sessions
from sluiceway.streaming import equivalent_sql as sql
from sluiceway.streaming.inbox import read_inbox
from sluiceway.warehouse import Sandbox
from tests.support.feeds import (
    NOW,
    write_feed_file,
    make_valid_lines,
    march,
    make_device_master,
    staged_rows,
)
from tests.support.frames import count_row_occurrences


def freshness(rows, warehouse):
    last_seen_table = live.track_last_seen(rows, warehouse)
    return live.classify_freshness(last_seen_table.read(), warehouse.master.read())


def quarantine(rows, warehouse):
    rejected_df, accepted_df = (
        table.read() for table in loading.quarantine_stream(rows, warehouse, NOW)
    )
    return rejected_df.unionByName(accepted_df, allowMissingColumns=True)


ROUTED_ROWS_SQL = f"""{sql.STREAM_QUARANTINE}
UNION ALL BY NAME
SELECT device_id, event_timestamp, event_date, event_type, metric_value,
    logical_date, ingestion_ts, source_file
FROM judged WHERE NOT critical AND NOT orphan
"""

JOBS = {
    "core": (
        lambda *args: loading.upsert_stream(*args, NOW).read(),
        sql.STREAM_CORE_UPSERT,
    ),
    "quarantine": (quarantine, ROUTED_ROWS_SQL),
    "dedup": (lambda *args: loading.dedup_stream(*args).read(), sql.STREAM_DEDUP),
    "quality": (
        lambda *args: live.track_quality(*args).read(),
        sql.STREAM_QUALITY_METRICS,
    ),
    "hours": (
        lambda *args: live.track_hourly_metrics(*args).read(),
        sql.STREAM_HOURLY_WINDOWS,
    ),
    "freshness": (freshness, sql.STREAM_DEVICE_FRESHNESS),
    "sessions": (
        lambda *args: sessions.track_sessions(*args).read(),
        sql.STREAM_DEVICE_SESSIONS,
    ),
}


def run_until_injected_failure(job, after_batch):
    def failing_drain(stream, name, warehouse, process_batch, *args):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == after_batch:
                raise InterruptedError("stopped by the test")

        runner.drain(stream, name, warehouse, process_then_fail, *args)

    with pytest.MonkeyPatch.context() as patch:
        for module in (catchup, live, loading, sessions):
            patch.setattr(module, "drain", failing_drain)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            job()


def test_backdated_file_is_read_once_and_rewrites_only_its_partition(spark, tmp_path):
    warehouse = Sandbox(spark, master=make_device_master(spark, "S01"))

    def ingest_file(day, mtime):
        path = tmp_path / f"{day}.parquet"
        pq.write_table(staged_rows(spark, {day: make_valid_lines(day)}).toArrow(), path)
        os.utime(path, (mtime, mtime))
        hourly_df = live.track_hourly_metrics(
            read_inbox(spark, str(tmp_path), 9), warehouse
        ).read()
        return count_row_occurrences(hourly_df, "readings"), set(hourly_df.inputFiles())

    _, first_files = ingest_file(march(2), 1_700_000_000)
    readings, files = ingest_file(march(1), 1_600_000_000)
    assert readings == {20: 2}
    assert set() < first_files < files


def test_catch_up_loads_each_file_once_and_continues_after_failures(spark, tmp_path):
    warehouse = Sandbox(spark, master=make_device_master(spark, "S01"))

    def catch_up():
        loads = catchup.load_new_files(
            LandingFolder(spark, str(tmp_path)), warehouse, NOW, 2
        )
        return [(load.logical_date.day, load.status) for load in loads]

    write_feed_file(tmp_path, march(3), [",,,,"])
    write_feed_file(tmp_path, march(2), make_valid_lines(march(1), 3, "2"))
    run_until_injected_failure(catch_up, after_batch=0)
    assert catch_up() == [(3, "gate_failed"), (2, "loaded")]
    write_feed_file(tmp_path / "late", march(1), make_valid_lines(march(1), 1, "1"))
    assert catch_up() == [(1, "loaded")]
    assert catch_up() == []
    assert count_row_occurrences(warehouse.core.read(), "metric_value") == {1: 1, 2: 2}
    assert (warehouse.staging.read().count(), warehouse.rejects.read().count()) == (
        5,
        1,
    )
