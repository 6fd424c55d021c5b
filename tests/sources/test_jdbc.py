"""Tests for JDBC reads and writes against an embedded database."""

from datetime import date, datetime

import pytest

from sluiceway.session import run_in_background
from sluiceway.sources.jdbc import MAX_SEND_ATTEMPTS, Database, get_session_database
from tests.support.frames import (
    count_row_occurrences,
    max_partition_fraction,
    create_df,
    get_physical_plan,
)

ROWS = [
    (None, None, None),
    ("", date(2025, 3, 9), datetime(2025, 3, 9, 2, 30, 0, 1)),
    ("padded ", date(2025, 3, 9), datetime(2025, 3, 9)),
    ("padded ", date(2025, 3, 9), datetime(2025, 3, 9)),
    ("😀" * 40_000, date(2036, 1, 1), datetime(1969, 1, 1)),
]


@pytest.fixture(scope="module")
def database(spark):
    return get_session_database(spark)


@pytest.fixture
def rows(spark):
    return create_df(spark, ROWS, "text string, day date, moment timestamp_ntz")


@pytest.fixture
def repeat(monkeypatch):
    """Return a function that simulates a task committing twice in each of the next `times` inserts.

    That function returns a list that collects the row count of each non-empty insert.
    """
    original_insert = Database.insert
    insert_row_counts = []

    def simulate_task_retries(times):
        def insert_with_task_retry(database, df, table):
            original_insert(database, df, table)
            if first_row := df.first():
                insert_row_counts.append(df.count())
                if len(insert_row_counts) <= times:
                    original_insert(
                        database,
                        df.filter(df.transfer_part == first_row.transfer_part),
                        table,
                    )

        monkeypatch.setattr(Database, "insert", insert_with_task_retry)
        return insert_row_counts

    return simulate_task_retries


def test_round_trip_preserves_rows(spark, database, rows):
    database.append(rows, "twice")
    database.append(rows, "twice")
    assert count_row_occurrences(
        database.read_appended(spark, "twice")
    ) == count_row_occurrences(rows) + count_row_occurrences(rows)


def test_task_retry_does_not_duplicate_rows(spark, database, rows, repeat):
    insert_row_counts = repeat(times=1)
    assert database.append(rows, "retried") == len(ROWS)
    assert database.read(spark, "retried").count() == len(ROWS)
    assert count_row_occurrences(
        database.read_appended(spark, "retried")
    ) == count_row_occurrences(rows)
    assert len(insert_row_counts) == 2 and insert_row_counts[1] < insert_row_counts[0]


def test_append_keeps_only_existing_rows_when_retries_are_exhausted(
    spark, database, rows, repeat
):
    database.append(rows, "failing")
    repeat(times=MAX_SEND_ATTEMPTS)
    with pytest.raises(RuntimeError, match="nothing was added"):
        database.append(rows, "failing")
    assert count_row_occurrences(
        database.read_appended(spark, "failing")
    ) == count_row_occurrences(rows)


def test_append_with_schema_evolution_tolerates_task_retry(
    spark, database, rows, repeat
):
    database.insert(rows.select("text").limit(0), "widened")
    repeat(times=1)
    assert database.append_widening(rows, "widened") == len(ROWS)
    assert count_row_occurrences(
        database.read(spark, "widened")
    ) == count_row_occurrences(rows)


def test_appended_rows_are_read_in_parallel_without_a_shuffle(spark, database):
    database.append(spark.range(1000), "numbers")
    numbers = database.read_appended(spark, "numbers")
    assert "Exchange" not in get_physical_plan(numbers)
    assert max_partition_fraction(numbers) < 0.2


def test_parallel_writers_do_not_fill_heap_with_row_locks(spark, database):
    numbers = spark.range(100_000, numPartitions=4)
    write_future = run_in_background(spark, lambda: database.insert(numbers, "crowded"))
    locks = database.read(spark, "SYSCS_DIAG.LOCK_TABLE")
    lock_counts = [0]
    while not write_future.done():
        lock_counts.append(locks.count())
    write_future.result()
    assert max(lock_counts) < 100
    assert count_row_occurrences(
        database.read(spark, "crowded")
    ) == count_row_occurrences(numbers)


def test_string_filters_use_spark_comparison_semantics(spark, database, rows):
    database.append(rows, "compared")
    stored = database.read(spark, "compared")
    assert count_row_occurrences(stored.filter("text IN ('padded', '')"), "text") == {
        "": 1
    }


def test_appending_empty_dataframe_creates_empty_table(spark, database, rows):
    assert database.append(rows.limit(0), "vacant") == 0
    assert database.read_appended(spark, "vacant").collect() == []
