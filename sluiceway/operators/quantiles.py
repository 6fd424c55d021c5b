"""Exact quantiles per group, for groups of any size.

Uses the nearest-rank method: quantile q of n values is the value at rank ceil(q * n). The median of
an even number of values is therefore the lower middle one, and results keep the input type. Spark's
exact ``percentile`` is avoided because it holds all of a group's values in one task's memory.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, when

from sluiceway.operators.skew import HotKeys, lookup_join
from sluiceway.operators.windows import SlicedWindow, group_sum, running_sum
from sluiceway.scratch import materialize

MEDIAN = Fraction(1, 2)


def group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, Fraction],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Compute ``value_count`` and the given quantiles for each group that has non-null values.

    Rows are first aggregated to a count per distinct value, then ranked in a sliced window.
    """
    values = df.filter(col(value_column).isNotNull()).select(*keys, value_column)
    ranked = SlicedWindow.fit(values, keys, value_column, hot=hot_keys).with_columns(
        values.groupBy(*keys, value_column).agg(F.count("*").alias("_copies")),
        _rank=running_sum("_copies"),
        value_count=group_sum("_copies"),
    )
    return ranked.groupBy(*keys, "value_count").agg(
        *(
            _quantile_from_ranks(q, value_column).alias(name)
            for name, q in quantiles.items()
        )
    )


def with_quantiles(
    df: DataFrame,
    hot_keys: HotKeys,
    value_column: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Add the ``value_count`` and quantiles of each row's group. Values must not be null.

    Without hot keys, this uses a single window and leaves the rows partitioned by group for the next
    step. Use :func:`~sluiceway.operators.skew.apply_with_skew_split` so most rows take that path.
    """
    if hot_keys.hashes:
        stats = materialize(
            group_quantiles(df, hot_keys.keys, value_column, quantiles, hot_keys),
            "quantiles",
        )
        return lookup_join(df, stats, hot_keys.keys, "inner", hot=hot_keys)
    by_value = Window.partitionBy(*hot_keys.keys).orderBy(value_column)
    full_frame = by_value.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = df.withColumns(
        {
            "_rank": row_number().over(by_value),
            "value_count": F.count("*").over(full_frame),
        }
    )
    columns = {
        name: _quantile_from_ranks(q, value_column).over(full_frame)
        for name, q in quantiles.items()
    }
    return ranked.withColumns(columns).drop("_rank")


def _quantile_from_ranks(q: Fraction, value_column: str) -> Column:
    rank = col("_rank").cast("long")
    count = col("value_count")
    return F.min(when(rank * q.denominator >= count * q.numerator, col(value_column)))
