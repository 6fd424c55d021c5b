"""Checks for constraints that Parquet tables cannot enforce: types, NOT NULL and key uniqueness."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct

from sluiceway.dataset import LOGICAL_DATE, Dataset
from sluiceway.functions.text import all_of, any_of, column
from sluiceway.operators.merge import time_keys_first
from sluiceway.operators.schema import malformed_flag_name, cast_fields

SOURCE_ROWS = "_source_rows"


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a single row with the null count of each of ``columns``."""
    return df.agg(*(count_if(column(name).isNull()).alias(name) for name in columns))


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicate keys with their ``row_count``."""
    key_counts = df.groupBy(*map(column, keys)).agg(count("*").alias("row_count"))
    return key_counts.filter(col("row_count") > 1)


def build_core_candidates(
    accepted: DataFrame, dataset: Dataset, num_partitions: int | None = None
) -> DataFrame:
    """Cast the accepted rows and deduplicate them to one row per load and key.

    Each output row has the values to write, its source row count, and a violation count for each
    constraint, so the checks and the merge share a single shuffle.

    Args:
        num_partitions: Repartition to this many partitions before aggregating, to bound task memory.
    """
    typed = cast_fields(accepted, dataset)
    counts = [count("*").alias(SOURCE_ROWS)]
    counts += [
        count_if(flag).alias(name)
        for name, flag in _row_violation_flags(dataset).items()
    ]
    grain = time_keys_first(typed, [*dataset.key, LOGICAL_DATE])
    by_key = (
        typed.repartition(num_partitions, *grain) if num_partitions else typed
    ).groupBy(*grain)
    if not dataset.latest_by:
        # A duplicate key fails the load, so it does not matter which of its values is kept.
        return by_key.agg(
            *counts, *(F.max(column(n)).alias(n) for n in dataset.value_names)
        )
    sort_columns = dict.fromkeys([*dataset.latest_by, *dataset.value_names])
    latest = by_key.agg(
        *counts, F.max(struct(*map(column, sort_columns))).alias("_winner")
    )
    values = {name: col("_winner")[name] for name in dataset.value_names}
    return latest.withColumns(values).drop("_winner")


def count_load_violations(
    candidates: DataFrame, dataset: Dataset, *group_by: Column
) -> DataFrame:
    """Compute ``survivor_rows``, a count per violation type, and ``would_abort`` for each load.

    ``group_by`` adds grouping columns within each load.
    """
    has_full_key = all_of(column(name).isNotNull() for name in dataset.key)
    counts = candidates.groupBy(LOGICAL_DATE, *group_by).agg(
        F.sum(SOURCE_ROWS).alias("survivor_rows"),
        *(F.sum(column(name)).alias(name) for name in _row_violation_names(dataset)),
        count_if(has_full_key & (col(SOURCE_ROWS) > 1)).alias("repeated_keys"),
    )
    would_abort = any_of(column(name) > 0 for name in fatal_violation_names(dataset))
    return counts.withColumn("would_abort", would_abort)


def fatal_violation_names(dataset: Dataset) -> list[str]:
    """Return the :func:`count_load_violations` columns that must be 0 for a load to be written."""
    return [
        *_row_violation_names(dataset),
        *([] if dataset.latest_by else ["repeated_keys"]),
    ]


def _row_violation_names(dataset: Dataset) -> list[str]:
    malformed_names = [malformed_flag_name(field.name) for field in dataset.converted]
    return [*malformed_names, *map(_null_flag_name, dataset.required)]


def _row_violation_flags(dataset: Dataset) -> dict[str, Column]:
    flags = {
        (flag := malformed_flag_name(field.name)): column(flag)
        for field in dataset.converted
    }
    for name in dataset.required:
        is_malformed = flags.get(malformed_flag_name(name), lit(False))
        flags[_null_flag_name(name)] = column(name).isNull() & ~is_malformed
    return flags


def _null_flag_name(field_name: str) -> str:
    return f"null_{field_name}"
