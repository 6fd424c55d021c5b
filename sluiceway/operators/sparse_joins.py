"""Joins that avoid shuffling unmatched rows when few rows match the lookup table.

A fixed-size bitmap of the lookup keys is broadcast to pre-filter rows that cannot match. With tens
of millions of keys the bitmap saturates and the join degrades to a full shuffle, with the same
result. Join keys must have the same types on both sides.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from sluiceway.functions.text import column

_BITMAP_WORDS = 1 << 19


def filter_possible_matches(
    df: DataFrame, lookup_df: DataFrame, *keys: str
) -> DataFrame:
    """Return all rows whose keys are in ``lookup_df`` (null-safe), plus some false positives."""
    return _probe_bitmap(df, lookup_df, keys, "left_semi")


def filter_definite_misses(
    df: DataFrame, lookup_df: DataFrame, *keys: str
) -> DataFrame:
    """Return the rows that :func:`filter_possible_matches` excludes."""
    return _probe_bitmap(df, lookup_df, keys, "left_anti")


def sparse_left_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left join ``df`` to ``lookup_df``, scanning ``df`` twice instead of shuffling all of it.

    Pass a materialized ``lookup_df`` so that adaptive query execution can split skewed keys.
    """
    joined_df = filter_possible_matches(df, lookup_df, key).join(lookup_df, key, "left")
    return joined_df.unionByName(
        filter_definite_misses(df, lookup_df, key), allowMissingColumns=True
    )


def _probe_bitmap(
    df: DataFrame, lookup_df: DataFrame, keys: tuple[str, ...], how: str
) -> DataFrame:
    key_hash = xxhash64(*map(column, keys))
    word = pmod(shiftright(key_hash, 6), _BITMAP_WORDS)
    bit = pmod(key_hash, 64).cast("int")
    mask = call_function("shiftleft", lit(1).cast("long"), bit)
    bitmap_df = lookup_df.groupBy(word.alias("_word")).agg(bit_or(mask).alias("_bits"))
    is_set = (word == col("_word")) & (getbit("_bits", bit) == 1)
    return df.join(broadcast(bitmap_df), is_set, how)
