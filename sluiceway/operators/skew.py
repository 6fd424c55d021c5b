"""Data skew handling: hot key detection and salted joins."""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from sluiceway.functions.text import all_of, column
from sluiceway.scratch import materialize
from sluiceway.session import fits_broadcast, shuffle_partitions

MIN_HOT_ROWS = 1_000
MIN_FANOUT = 16
MAX_FANOUT = 10_000

_COUNTERS_PER_KEY = 8
_SKETCHES_PER_LANE = 64
_SALT = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """The values of ``keys`` that each account for more than ``1 / fanout`` of a table's rows.

    There are at most ``fanout`` hot keys. They only affect partitioning, so false positives and
    false negatives do not change results.
    """

    keys: tuple[str, ...]
    hashes: tuple[int, ...]
    fanout: int

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> Self:
        """Detect hot keys with a frequent-items sketch, without shuffling the input rows."""
        num_tasks = shuffle_partitions(df.sparkSession)
        fanout = min(max(2 * num_tasks, MIN_FANOUT), MAX_FANOUT)
        # Merge the sketches in parallel groups, each returning only its candidate hot keys.
        num_merge_groups = -(-num_tasks // _SKETCHES_PER_LANE)
        sketch = f"approx_top_k(key, {fanout}, {fanout * _COUNTERS_PER_KEY})"
        summaries = (
            df.select(xxhash64(*map(column, keys)).alias("key"))
            .coalesce(max(num_tasks, fanout))
            .withColumn("lane", spark_partition_id() % num_merge_groups)
            .groupBy("lane")
            .agg(F.count("*").alias("size"), expr(sketch).alias("frequent"))
            .selectExpr(
                "size", f"filter(frequent, key -> key.count * {2 * fanout} >= size)"
            )
            .collect()
        )
        counts = sum((Counter(dict(frequent)) for _, frequent in summaries), Counter())
        threshold = max(sum(size for size, _ in summaries) / fanout, MIN_HOT_ROWS)
        hot_hashes = (
            key for key, count in counts.most_common(fanout) if count >= threshold
        )
        return cls(tuple(keys), tuple(hot_hashes), fanout)

    def matches(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return xxhash64(*map(column, self.keys)).isin(*self.hashes)


def apply_with_skew_split(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, HotKeys], DataFrame],
) -> DataFrame:
    """Apply a per-key transformation to hot and non-hot keys separately and union the results.

    ``transform`` receives the hot keys of its input, so only those incur the skew handling cost.
    Skew handling takes several passes, so the hot rows are materialized to avoid full rescans.
    """
    hot = HotKeys.find(df, keys)
    if not hot.hashes:
        return transform(df, hot)
    non_hot_df = transform(df.filter(~hot.matches()), replace(hot, hashes=()))
    return non_hot_df.unionByName(
        transform(materialize(df.filter(hot.matches()), "hot-rows"), hot)
    )


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    hot: HotKeys | None = None,
    shuffle: bool = False,
) -> DataFrame:
    """Join a potentially skewed ``fact_df`` to a lookup table with one row per key.

    A lookup within the session's broadcast threshold is left for Spark to broadcast. A larger one
    uses a salted shuffle join: fact rows with hot keys are distributed across many tasks, and only
    those keys' lookup rows are replicated to each.

    Args:
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        null_safe: Let null keys match each other.
        hot: Precomputed hot keys of ``fact_df``, to skip the detection pass.
        shuffle: Force a shuffle join, regardless of Spark's size estimates.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copied lookup rows")
    needs_shuffle = shuffle or not fits_broadcast(lookup_df)
    if needs_shuffle and (hot := hot or HotKeys.find(fact_df, keys)).hashes:
        fact_df, lookup_df = _add_salt(fact_df, lookup_df, hot.matches(), hot.fanout)
    if shuffle:
        lookup_df = lookup_df.hint("merge")

    join_keys = [*keys, _SALT] if _SALT in lookup_df.columns else keys
    aliases = {name: f"_lookup_{position}" for position, name in enumerate(join_keys)}
    condition = all_of(
        column(name).eqNullSafe(col(alias)) if null_safe else column(name) == col(alias)
        for name, alias in aliases.items()
    )
    return fact_df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        _SALT, *aliases.values()
    )


def _add_salt(
    fact_df: DataFrame, lookup_df: DataFrame, is_hot: Column, fanout: int
) -> tuple[DataFrame, DataFrame]:
    # A retried task must send every row to the same partition, so the salt cannot be random.
    # A counter over sorted rows is deterministic and, unlike a row hash, also spreads duplicates.
    fact_columns = [column(name) for name in fact_df.columns]
    fact_df = fact_df.sortWithinPartitions(xxhash64(*fact_columns), *fact_columns)
    salt = pmod(F.hash(monotonically_increasing_id()), lit(fanout))
    max_salt = when(is_hot, fanout - 1).otherwise(0)
    return (
        fact_df.withColumn(_SALT, when(is_hot, salt).otherwise(0)),
        lookup_df.withColumn(_SALT, explode(sequence(lit(0), max_salt))),
    )
