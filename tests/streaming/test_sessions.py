from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from sluiceway.streaming.inbox import read_inbox
from sluiceway.streaming.sessions import track_sessions
from sluiceway.warehouse import Table, Warehouse
from tests.support.feeds import march, staged_rows
from tests.support.frames import count_row_occurrences


@pytest.fixture
def receive(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    inbox = str(tmp_path / "inbox")

    def ingest_events(*timestamps):
        staged_df = staged_rows(
            spark, {march(1): [f"S01,{timestamp},,," for timestamp in timestamps]}
        )
        staged_df.write.parquet(inbox, mode="append")
        sessions = track_sessions(
            read_inbox(spark, inbox, files_per_batch=99), warehouse
        )
        return set(
            count_row_occurrences(
                sessions.read(), "session_start", "session_end", "readings"
            )
        )

    return ingest_events


def test_late_event_merges_sessions_across_months_without_rewriting_older_partitions(
    receive, tmp_path
):
    old = datetime(2023, 6, 1)
    feb_noon = datetime(2024, 2, 29, 12)
    mar_noon = datetime(2024, 3, 1, 12)
    assert receive(old, feb_noon, mar_noon) == {
        (old, old, 1),
        (feb_noon, feb_noon, 1),
        (mar_noon, mar_noon, 1),
    }
    files_before = set(tmp_path.rglob("key_month=2023-06-01/*.parquet"))
    assert receive(datetime(2024, 3, 1)) == {(old, old, 1), (feb_noon, mar_noon, 3)}
    assert (
        set(tmp_path.rglob("key_month=2023-06-01/*.parquet")) == files_before != set()
    )


def test_failure_before_clearing_stale_partition_does_not_duplicate_sessions(
    receive, monkeypatch
):
    evening = datetime(2024, 2, 29, 23)
    morning = datetime(2024, 3, 1, 1)
    receive(evening)

    def write_then_fail(table, df, _partitions):
        table._write(df, overwrite=True)
        raise InterruptedError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "_replace", write_then_fail)
        receive(morning)
    assert receive() == {(evening, morning, 2)}
