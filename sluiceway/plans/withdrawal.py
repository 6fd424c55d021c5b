"""Rollback of a load from the core table, even after later loads have run.

Upserts keep no history, so rollback requires a log of the rows each load overwrote. Logging is
enabled the first time :class:`UndoLog` is opened on a warehouse.
"""

from datetime import date
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    collect_set,
    lag,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from sluiceway.dataset import LOGICAL_DATE
from sluiceway.errors import LoadError
from sluiceway.functions.text import column
from sluiceway.operators.calendar import date_literal
from sluiceway.operators.merge import KEY_HASH, time_keys_first, with_key_hash
from sluiceway.operators.schema import schema_diff
from sluiceway.operators.sparse_joins import (
    filter_definite_misses,
    filter_possible_matches,
)
from sluiceway.plans.core_load import LOAD_SEQUENCE
from sluiceway.scratch import materialize, materialized
from sluiceway.warehouse import TableSpec, Warehouse
from sluiceway.warehouse.census import PartitionRowCounts
from sluiceway.warehouse.layers import CORE
from sluiceway.warehouse.schemas import core_spec

_ENTRY_COLUMNS = "load_date date, load_no bigint, withdrawn boolean"


class UndoLog:
    """An undo log with one entry per load and written key, partitioned like the core table.

    Each entry holds the before-image of the overwritten core row. For inserts, the non-key core
    columns are null. ``load_no`` increases with each successive load of a key.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        core = core_spec(warehouse.dataset)
        schema = StructType(
            [*core.schema.toNullable(), *StructType.fromDDL(_ENTRY_COLUMNS)]
        )
        spec = TableSpec(
            _undo_table_name(warehouse), schema, partitioning=core.partitioning
        )
        self.table = warehouse.table(CORE, spec)
        self._key = list(core.key)

    @classmethod
    def if_kept(cls, warehouse: Warehouse) -> Self | None:
        """Return the warehouse's undo log, or None if it does not exist."""
        return (
            cls(warehouse)
            if warehouse.has_table(CORE, _undo_table_name(warehouse))
            else None
        )

    def record(self, existing: DataFrame, incoming: DataFrame) -> None:
        """Log before-images for the rows about to be upserted. Logging them twice is safe.

        Most keys are new and written once, so only the rest are sorted to find the previous version.
        """
        self.table.add_columns(existing.schema)
        log_df = self.table.read(self.table.partitions_of(incoming))
        max_load_no = log_df.agg(F.max("load_no")).first()[0] or 0
        value_struct = struct(*map(column, schema_diff(existing.columns, self._key)))
        window = Window.partitionBy(*time_keys_first(incoming, self._key)).orderBy(
            LOAD_SEQUENCE
        )
        entry_cols = (
            *map(column, self._key),
            col(LOGICAL_DATE).alias("load_date"),
            (col(LOAD_SEQUENCE) + max_load_no).alias("load_no"),
            lit(False).alias("withdrawn"),
        )
        versions_df = with_key_hash(existing.unionByName(incoming, True), self._key)
        with materialized(
            versions_df.groupBy(KEY_HASH).count().filter("count > 1")
        ) as duplicates_df:
            inserts_df = filter_definite_misses(
                with_key_hash(incoming, self._key), duplicates_df, KEY_HASH
            )
            before_images_df = (
                filter_possible_matches(versions_df, duplicates_df, KEY_HASH)
                .select(*entry_cols, lag(value_struct).over(window).alias("replaced"))
                .filter("load_no IS NOT NULL")
                .select("*", "replaced.*")
            )
            self.table.append(
                before_images_df.unionByName(inserts_df.select(*entry_cols), True)
            )


def roll_back_load(logical_date: date, warehouse: Warehouse) -> DataFrame:
    """Restore core as if this date had never been loaded. Staging and rejects are not modified.

    Returns the core row for each key the load wrote, with its ``outcome``: 'kept' if a later write
    updated the key, otherwise 'restored' to a previous version or 'deleted'. Safe to rerun.
    """
    if not (undo_log := UndoLog.if_kept(warehouse)):
        raise LoadError(
            "this warehouse keeps no undo log, so its loads cannot be withdrawn"
        )
    core = warehouse.core
    keys = list(warehouse.dataset.key)
    undo_log.table.add_columns(core.schema)
    value_cols = schema_diff(core.schema.names, keys)
    partitions = PartitionRowCounts.of(undo_log.table, "load_date").partitions_with(
        [logical_date]
    )

    is_target_load = col("load_date") == date_literal(logical_date)
    marked_df = undo_log.table.read(partitions).withColumn(
        "withdrawn", col("withdrawn") | is_target_load
    )
    undo_log.table.replace_partitions(marked_df, partitions, clustered=True)

    log_df = undo_log.table.read(partitions)
    max_active_load_no = F.max(when(~col("withdrawn"), col("load_no"))).over(
        Window.partitionBy(*keys)
    )
    undone_load = when(
        col("load_no") > zeroifnull(max_active_load_no), struct("load_no", "load_date")
    )
    plan_df = materialize(
        filter_possible_matches(log_df, log_df.filter(is_target_load), *keys)
        .withColumn("undone", undone_load)
        .groupBy(*keys)
        .agg(
            bool_or(is_target_load).alias("was_written"),
            collect_set("undone.load_date").alias("undone_dates"),
            min_by(struct(*map(column, value_cols)), "undone.load_no").alias("earlier"),
        )
        .filter("was_written"),
        "withdrawal",
    )

    is_undone = array_contains("undone_dates", col(LOGICAL_DATE))
    restored_cols = {
        c: when(is_undone, col("earlier")[c]).otherwise(column(c)) for c in value_cols
    }
    existing_df = core.read(partitions)
    partitioning = core.spec.partitioning
    reverted_df = (
        filter_possible_matches(existing_df, plan_df, *keys)
        .join(plan_df, keys, "left")
        .withColumns(restored_cols)
        .filter(col(LOGICAL_DATE).isNotNull())
        .withColumn(partitioning.column, partitioning.value())
        .hint("rebalance", partitioning.column)
        .select(*map(column, existing_df.columns))
    )
    remaining_df = reverted_df.union(
        filter_definite_misses(existing_df, plan_df, *keys)
    )
    core.replace_partitions(remaining_df, partitions, clustered=True)

    outcome = (
        when(col(LOGICAL_DATE).isNull(), "deleted")
        .when(col(LOGICAL_DATE) == col("earlier")[LOGICAL_DATE], "restored")
        .otherwise("kept")
    )
    result_df = plan_df.join(
        filter_possible_matches(core.read(partitions), plan_df, *keys), keys, "left"
    )
    return result_df.select(
        *map(column, [*keys, *value_cols]), outcome.alias("outcome")
    )


def _undo_table_name(warehouse: Warehouse) -> str:
    return f"{warehouse.dataset.name}_undo"
