"""Reproducible fixed-size random sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    explode,
    least,
    lit,
    log,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    to_json,
    transform,
    xxhash64,
)

from sluiceway.functions.text import column


def sample_per_group(
    df: DataFrame, group_by: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Sample ``size`` rows per group without replacement, keeping all rows of smaller groups.

    Each row gets an exponential arrival time from a hash of its content, and the earliest are
    selected, so the sample is uniform and independent of input order. Duplicate rows are collapsed
    to a count: at most ``size`` copies can be selected, and their arrival times are generated
    directly, since each inter-arrival time is exponential with a rate equal to the copies remaining.
    """
    columns = [column(name) for name in df.columns]
    row_json = to_json(struct(*columns))
    row_counts = df.groupBy(*columns).agg(count("*").alias("_copies"))

    def draw_interarrival_time(copy_index):
        bits = shiftrightunsigned(xxhash64("_content", copy_index, lit(seed)), 11)
        return -log((bits + 1) / 2.0**53) / (col("_copies") - copy_index)

    copy_indices = sequence(lit(0), least(col("_copies"), lit(size)) - 1)
    arrival_time = aggregate(
        F.slice("_waits", 1, "_place"), lit(0.0), lambda acc, x: acc + x
    )
    by_arrival = Window.partitionBy(*group_by).orderBy("_arrival", "_content")
    return (
        row_counts.withColumn("_content", xxhash64(row_json))
        .withColumn("_waits", transform(copy_indices, draw_interarrival_time))
        .withColumn("_place", explode(sequence(lit(1), F.size("_waits"))))
        .select(*columns, "_content", arrival_time.alias("_arrival"))
        .withColumn("_rank", row_number().over(by_arrival))
        .filter(col("_rank") <= size)
        .select(*columns)
    )
