"""Upserts and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, row_number, struct, when, xxhash64

from sluiceway.functions.text import column, quote_name

KEY_HASH = "_key_hash"


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return ``target`` with new keys from ``source`` inserted and matching keys updated.

    An update overwrites ``update_columns`` (by default all), even with nulls. Nothing is deleted.
    Both sides must have the same columns and unique non-null keys, so the join cannot be skewed.
    """
    value_columns = [name for name in target.columns if name not in keys]
    updated = value_columns if update_columns is None else update_columns
    stored = target.withColumn("_present", lit(True)).alias("stored")
    incoming = source.withColumn("_present", lit(True)).alias("incoming")

    def merge_column(name: str) -> Column:
        if name in keys:
            return column(name)
        primary, fallback = (
            ("incoming", "stored") if name in updated else ("stored", "incoming")
        )
        preferred = when(
            col(f"{primary}._present"), col(f"{primary}.{quote_name(name)}")
        )
        return preferred.otherwise(col(f"{fallback}.{quote_name(name)}")).alias(name)

    return stored.join(incoming, list(keys), "full").select(
        *map(merge_column, target.columns)
    )


def dedup_latest(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_column: str | None = None,
) -> DataFrame:
    """Keep the latest row per key according to ``order_by``, with nulls sorting lowest.

    The remaining columns break ties, so the result does not depend on input order. Partial
    aggregation reduces each key's rows before the shuffle, however many there are. If given,
    ``count_column`` names an extra column with the number of input rows per key.
    """
    sort_columns = [
        name for name in dict.fromkeys([*order_by, *df.columns]) if name not in keys
    ]
    latest = df.groupBy(*time_keys_first(df, keys)).agg(
        F.max(struct(*map(column, sort_columns))).alias("_winner"),
        count("*").alias("_rows"),
    )
    columns = (
        column(n) if n in keys else col("_winner")[n].alias(n) for n in df.columns
    )
    return latest.select(
        *columns, *([col("_rows").alias(count_column)] if count_column else [])
    )


def with_key_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``KEY_HASH``, a 64-bit hash that is cheaper to shuffle and compare than the keys.

    Hashes can collide, so use it only to prefilter rows for an exact comparison.
    """
    return df.withColumn(KEY_HASH, xxhash64(*map(column, keys)))


def time_keys_first(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    """Return the key columns with timestamps first, to speed up sort-based aggregation.

    Spark sorts on an 8-byte prefix of the first key and compares full rows only on a tie.
    Timestamps rarely tie.
    """
    types = dict(df.dtypes)
    return [
        column(name)
        for name in sorted(keys, key=lambda name: "timestamp" not in types[name])
    ]


def dedup_latest_sorted(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the latest row per key according to ``order_by``, range-partitioned and sorted by key.

    A single shuffle and sort both deduplicates the rows and lays them out for writing. All rows for
    a key go to one task, so apply :func:`dedup_latest` first if a key can have many.
    """
    key_columns = [column(name) for name in keys]
    latest_first = Window.partitionBy(*key_columns).orderBy(
        *(column(name).desc() for name in order_by)
    )
    return (
        df.repartitionByRange(*key_columns)
        .withColumn("_age", row_number().over(latest_first))
        .filter(col("_age") == 1)
        .drop("_age")
    )
