"""Reporting marts. Each aggregates core before joining the device master."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    desc,
    grouping,
    grouping_id,
    max_by,
    row_number,
    try_divide,
    weekday,
    when,
)

from sluiceway.functions.clock import timestamp_ntz_literal
from sluiceway.telemetry import SENSOR_KEY


def daily_figures(core: DataFrame, master: DataFrame) -> DataFrame:
    """Compute counts, min, max, mean and closing value per event date, device and metric."""
    metric = col("metric_value")
    measured_at = when(metric.isNotNull(), col("event_timestamp"))
    group_keys = ["event_date", *SENSOR_KEY]
    daily_stats = core.groupBy(*group_keys).agg(
        count("*").alias("readings"),
        count_if(metric.isNull()).alias("null_metrics"),
        F.min(metric).alias("min_value"),
        F.max(metric).alias("max_value"),
        avg(metric.cast("double")).alias("avg_value"),
        max_by(metric, measured_at).alias("closing_value"),
    )
    enriched = _join_master(daily_stats, master, "device_name", "status")
    return enriched.select(
        *group_keys, "device_name", "status", *daily_stats.columns[len(group_keys) :]
    )


def fleet_totals(core: DataFrame, master: DataFrame) -> DataFrame:
    """Compute totals for all eight grouping sets of week, metric and device status.

    ``rollup_level`` is a bitmask of the rolled-up dimensions: 4, 2 and 1 respectively. Metrics have
    different units, so no mean is computed across them. The cube's input is pre-aggregated to one
    row per device, metric and week.
    """
    week_start = date_sub("event_date", weekday("event_date")).alias("week_start")
    weekly_stats = core.groupBy(week_start, *SENSOR_KEY).agg(
        count("*").alias("readings"),
        count("metric_value").alias("measured"),
        F.sum(col("metric_value").cast("double")).alias("total"),
    )
    dimensions = ["week_start", "event_type", "status"]
    mean = try_divide(F.sum("total"), F.sum("measured"))
    return (
        _join_master(weekly_stats, master, "status")
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rollup_level"),
            F.sum("readings").alias("readings"),
            count_distinct("device_id").alias("devices"),
            F.sum(col("readings") - col("measured")).alias("null_metrics"),
            when(grouping("event_type") == 0, mean).alias("avg_value"),
        )
        .select(
            "rollup_level",
            *dimensions,
            "readings",
            "devices",
            "null_metrics",
            "avg_value"
        )
    )


def get_last_known_values(
    core: DataFrame, master: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each sensor's latest and previous non-null values at or before ``as_of``."""
    non_null_readings = core.filter(
        col("metric_value").isNotNull()
        & (col("event_timestamp") <= timestamp_ntz_literal(as_of))
    )
    # Spark applies the rank limit before the shuffle, so tasks emit at most two rows per sensor.
    recency_rank = row_number().over(
        Window.partitionBy(*SENSOR_KEY).orderBy(desc("event_timestamp"))
    )
    latest_two = non_null_readings.withColumn("age", recency_rank).filter(
        col("age") <= 2
    )

    def get_value_at_rank(rank: int, column: str):
        return F.max(when(col("age") == rank, col(column)))

    latest_values = latest_two.groupBy(*SENSOR_KEY).agg(
        get_value_at_rank(1, "event_timestamp").alias("event_timestamp"),
        get_value_at_rank(1, "metric_value").alias("metric_value"),
        get_value_at_rank(2, "event_timestamp").alias("previous_timestamp"),
        get_value_at_rank(2, "metric_value").alias("previous_value"),
    )
    enriched = _join_master(latest_values, master, "device_name")
    return enriched.select(
        *SENSOR_KEY, "device_name", *latest_values.columns[len(SENSOR_KEY) :]
    )


def _join_master(aggregates: DataFrame, master: DataFrame, *columns: str) -> DataFrame:
    # Each device has one row per metric and period here, so high-volume devices don't skew the join.
    return aggregates.join(master.select("device_id", *columns), "device_id", "left")
