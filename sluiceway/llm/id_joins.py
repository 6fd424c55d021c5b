"""Joins against ID and count tables, which grow with the corpus.

Spark chooses a broadcast join based on a table's file size. IDs compress so well that a few
megabytes of Parquet can expand to hundreds of megabytes as a hash table built on the driver.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sluiceway.operators.skew import lookup_join
from sluiceway.session import fits_broadcast

# Approximate ratio of in-memory size to on-disk size for an ID table.
_MEMORY_EXPANSION_FACTOR = 32


def shuffle_unless_small(ids: DataFrame) -> DataFrame:
    """Add a sort-merge join hint unless ``ids`` is small enough in memory to broadcast."""
    return ids if fits_broadcast(ids, _MEMORY_EXPANSION_FACTOR) else ids.hint("merge")


def id_lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a :func:`lookup_join`, broadcasting ``lookup`` only if it is small enough in memory."""
    return lookup_join(
        facts,
        lookup,
        keys,
        how,
        shuffle=not fits_broadcast(lookup, _MEMORY_EXPANSION_FACTOR),
    )
