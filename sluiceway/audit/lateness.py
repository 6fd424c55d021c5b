"""Profiling of late-arriving readings, showing how far back a load modifies core."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, datediff

from sluiceway.dataset import LOGICAL_DATE
from sluiceway.functions.casts import cast_date, cast_timestamp
from sluiceway.functions.text import blank_to_null


def profile_arrival_delays(staged: DataFrame) -> DataFrame:
    """Count readings, devices and date/timestamp mismatches by load and delay in days."""
    parsed = staged.select(
        LOGICAL_DATE,
        blank_to_null("device_id").alias("device_id"),
        cast_timestamp("event_timestamp").cast("date").alias("day"),
        cast_date("event_date").alias("event_date"),
    )
    delays = parsed.groupBy(
        LOGICAL_DATE, datediff(LOGICAL_DATE, "day").alias("delay_days")
    ).agg(
        count("day").alias("readings"),
        count_distinct("device_id").alias("devices"),
        count_if(col("event_date") != col("day")).alias("date_mismatches"),
    )
    # Window partitions stay small: one row per calendar day rather than one per reading.
    window = Window.partitionBy(LOGICAL_DATE)
    share = F.sum("readings").over(window.orderBy("delay_days")) / F.sum(
        "readings"
    ).over(window)
    return delays.filter(col("readings") > 0).withColumn("cumulative_share", share)
