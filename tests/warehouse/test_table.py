import shutil
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from sluiceway.errors import ConstraintError, LoadError
from sluiceway.warehouse import Partitioning, TableSpec, Warehouse
from tests.support.feeds import march
from tests.support.frames import count_row_occurrences, create_df

LAKE_DIR_NAME = "it's [a] lake"
SCHEMA = "key int, value string, day date"
STORED_ROWS = {(1, "old", march(1)), (2, "old", march(2))}


def open_table(spark, base_dir, prefix=None):
    schema = StructType.fromDDL("key int NOT NULL, value string, day date NOT NULL")
    spec = TableSpec("items", schema, ("key",), Partitioning("day"))
    return Warehouse(spark, str(base_dir / LAKE_DIR_NAME), prefix=prefix).table(
        "core", spec
    )


def list_partition_files(base_dir, day):
    return set(base_dir.rglob(f"day={day}/*.parquet"))


@pytest.fixture
def table(spark, tmp_path):
    table = open_table(spark, tmp_path)
    table.append(create_df(spark, STORED_ROWS, SCHEMA))
    return table


def test_replace_partitions_does_not_rewrite_other_partitions(spark, tmp_path, table):
    files_before = list_partition_files(tmp_path, march(2))
    table.replace_partitions(
        create_df(spark, [(3, "new", march(1))], SCHEMA), [march(1)]
    )
    assert set(count_row_occurrences(table.read())) == {
        (3, "new", march(1)),
        (2, "old", march(2)),
    }
    assert list_partition_files(tmp_path, march(2)) == files_before != set()


@pytest.mark.parametrize("nothing", ["false", "key < 0"])
def test_replace_partitions_with_empty_input_clears_partition(table, nothing):
    table.replace_partitions(table.read().filter(nothing), [march(1)])
    assert table.read().collect() == [(2, "old", march(2))]


def test_replace_clears_partitions_missing_from_input(table):
    table.replace(table.read([march(2)]).withColumn("value", lit("new")))
    assert table.read().collect() == [(2, "new", march(2))]


def test_replace_handles_extreme_partition_dates(spark, table):
    days = [date.min, date(1582, 10, 10), date.max]
    for value in ("first", "second"):
        table.replace(create_df(spark, ((1, value, day) for day in days), SCHEMA))
    assert set(count_row_occurrences(table.read())) == {
        (1, "second", day) for day in days
    }


def test_failed_write_preserves_existing_rows(table):
    failing_df = table.read().withColumn(
        "value", expr("if(key = 2, raise_error('boom'), 'new')")
    )
    with pytest.raises(PySparkException, match="boom"):
        table.replace(failing_df)
    assert set(count_row_occurrences(table.read())) == STORED_ROWS


def test_merge_rewrites_only_affected_partitions(spark, tmp_path, table):
    files_before = list_partition_files(tmp_path, march(2))
    table.merge_versions(
        create_df(spark, [(1, None, march(1)), (3, "new", march(3))], SCHEMA)
    )
    assert dict(table.read().drop("day").collect()) == {1: None, 2: "old", 3: "new"}
    assert list_partition_files(tmp_path, march(2)) == files_before


def test_insert_writes_nothing_on_constraint_violation(spark, table):
    for keys in ([None], [1], [5, 5]):
        with pytest.raises(ConstraintError):
            table.insert(
                create_df(spark, ((key, "new", march(1)) for key in keys), SCHEMA)
            )
    assert set(count_row_occurrences(table.read())) == STORED_ROWS


def test_table_missing_from_catalog_is_reopened_from_files(spark, tmp_path, table):
    table.add_columns([StructField("probe.depth x", StringType())])
    table.append(
        create_df(
            spark, [(3, "new", march(3), "7")], f"{SCHEMA}, `probe.depth x` string"
        )
    )
    reopened = open_table(spark, tmp_path, prefix="reopened_")
    assert reopened.read().columns == ["key", "value", "day", "probe.depth x"]
    assert count_row_occurrences(reopened.read()) == count_row_occurrences(table.read())
    assert count_row_occurrences(reopened.read(), "`probe.depth x`") == {
        None: 2,
        "7": 1,
    }


def test_reopening_preserves_added_column_not_yet_in_data_files(spark, tmp_path, table):
    table.add_columns([StructField("added", IntegerType())])
    assert open_table(spark, tmp_path, prefix="widened_").read().dtypes[-1] == (
        "added",
        "int",
    )


def test_externally_written_files_are_imported(spark, tmp_path):
    external_df = create_df(
        spark, [(1, "old", march(1), "theirs")], f"{SCHEMA}, extra string"
    )
    external_df.write.partitionBy("day").parquet(
        str(tmp_path / LAKE_DIR_NAME / "core" / "items")
    )
    assert count_row_occurrences(
        open_table(spark, tmp_path).read()
    ) == count_row_occurrences(external_df)


@pytest.mark.parametrize("layout", [[], ["value"]], ids=["plain", "other partitions"])
def test_files_with_different_partition_layout_are_imported_once(
    spark, tmp_path, layout
):
    external_df = create_df(
        spark, [(1, "old", march(1), "theirs")], f"{SCHEMA}, extra string"
    )
    table_dir = str(tmp_path / LAKE_DIR_NAME / "core" / "items")
    external_df.write.partitionBy(*layout).parquet(table_dir)
    table = open_table(spark, tmp_path)
    assert count_row_occurrences(table.read()) == count_row_occurrences(external_df)
    table.merge_versions(create_df(spark, [(1, "new", march(1))], SCHEMA))
    assert count_row_occurrences(open_table(spark, tmp_path).read(), "value") == {
        "new": 1
    }


def test_mixed_partitioned_and_unpartitioned_files_raise_load_error(
    spark, tmp_path, table
):
    create_df(spark, STORED_ROWS, SCHEMA).write.parquet(
        str(tmp_path / LAKE_DIR_NAME / "core" / "items"), "append"
    )
    with pytest.raises(LoadError, match="beside its partitions"):
        open_table(spark, tmp_path)


def test_interrupted_partition_swap_is_recovered_once(spark, tmp_path, table):
    # Simulate a crash after the old partition is deleted but before the staged one is moved in.
    table_dir = tmp_path / LAKE_DIR_NAME / "core" / "items"
    replacement_df = create_df(
        spark, [(1, "swapped", march(1)), (4, "swapped", march(1))], SCHEMA
    )
    replacement_df.write.partitionBy("day").parquet(str(table_dir / ".spark-staging-1"))
    shutil.rmtree(table_dir / f"day={march(1)}")

    reopened = open_table(spark, tmp_path, prefix="restarted_")
    assert count_row_occurrences(reopened.read(), "value") == {"swapped": 2, "old": 1}
    for key in (4, 5):
        reopened.merge_versions(create_df(spark, [(key, "new", march(1))], SCHEMA))
    expected_values = {1: "swapped", 2: "old", 4: "new", 5: "new"}
    assert dict(reopened.read().drop("day").collect()) == expected_values


def test_prefix_cannot_be_reused_for_another_location(spark, tmp_path):
    open_table(spark, tmp_path / "one", prefix="taken_")
    with pytest.raises(ValueError, match="taken_core"):
        open_table(spark, tmp_path / "other", prefix="taken_")
