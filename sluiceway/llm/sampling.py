"""Size-bounded sampling for model training."""

from pyspark.sql import Column, DataFrame


def sample_by_hash(
    df: DataFrame, n_rows: int, sample_size: int, *order_by: Column
) -> DataFrame:
    """Return the first ``sample_size`` of ``n_rows`` rows, sorted by ``order_by``.

    The first sort key must be a 64-bit hash. Rows whose hash is far above the expected cutoff are
    filtered out before sorting, so only about twice the sample size is shuffled. Without this
    filter, each task would emit its own top ``sample_size`` rows.
    """
    fraction = (2 * sample_size + 100) / max(n_rows, 1)
    if fraction < 1:
        df = df.filter(order_by[0] < int(fraction * 2**64) - 2**63)
    return df.orderBy(*order_by).limit(sample_size)
