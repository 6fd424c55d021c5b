"""Shuffle partition sizing that keeps task size stable as the input grows.

Partial aggregation holds all groups of a file split in memory, and well-compressed files have many
millions of rows per split. With high-cardinality keys it barely reduces the data, so it is better
to repartition by key first, scaling the number of tasks with the row count.
"""

import math

from pyspark.sql import DataFrame

MAX_TASK_ROWS = 250_000
MIN_TASK_ROWS = 10_000


def estimate_task_count(df: DataFrame) -> int:
    """Estimate how many shuffle tasks ``df`` needs. This triggers a count, so pass a plain scan."""
    row_count = df.count()
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(row_count / MAX_TASK_ROWS), min(row_count // MIN_TASK_ROWS, cores), 1
    )
