"""Global ranking without a single-partition sort."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, floor

from sluiceway.operators.skew import lookup_join
from sluiceway.operators.windows import apply_over_slices, running_sum
from sluiceway.scratch import materialize

_VALUES_PER_SLICE = 65_536


def rank_descending(df: DataFrame, count_column: str, rank_column: str) -> DataFrame:
    """Add ``rank_column``: 1 plus the number of rows with a greater integer ``count_column``.

    Only the histogram of the counts is ranked, and the ranks are then joined back to the rows.
    """
    histogram = (
        df.groupBy(count_column)
        .agg(count("*").alias("_rows"))
        .withColumn("_band", floor(col(count_column) / _VALUES_PER_SLICE))
    )
    reverse_cumsum = {"_at_least": running_sum("_rows", reverse=True)}
    ranks = apply_over_slices(
        histogram, [], "_band", [count_column], reverse_cumsum
    ).select(count_column, (col("_at_least") - col("_rows") + 1).alias(rank_column))
    return lookup_join(df, materialize(ranks, "ranks"), [count_column])
