"""Freshness and volume checks. A run can succeed on a stale, truncated or duplicated file."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    lead,
    lit,
    size,
    sort_array,
    when,
    zeroifnull,
)

from sluiceway.dataset import LOGICAL_DATE
from sluiceway.functions.clock import DAY, SECOND, elapsed, timestamp_ntz_literal
from sluiceway.functions.text import blank_to_null
from sluiceway.operators.calendar import explode_following_days, build_load_calendar
from sluiceway.scratch import materialize

BASELINE_DAYS = 7
LOW_VOLUME, HIGH_VOLUME = 0.5, 1.5


def check_device_freshness(
    core: DataFrame, master: DataFrame, as_of: datetime, max_lag: timedelta = DAY
) -> DataFrame:
    """Return each registered device's last event time up to ``as_of`` and whether it is fresh.

    Readings after ``as_of`` come from incorrect clocks. They are counted in ``future_rows`` but do
    not affect freshness.
    """
    now = timestamp_ntz_literal(as_of)
    event_time = col("event_timestamp")
    device_activity = core.groupBy("device_id").agg(
        F.max(when(event_time <= now, event_time)).alias("last_event_at"),
        count_if(event_time > now).alias("future_rows"),
    )
    is_fresh = col("last_event_at") >= timestamp_ntz_literal(as_of - max_lag)
    return master.join(device_activity, "device_id", "left").select(
        "device_id",
        "status",
        "last_event_at",
        elapsed("last_event_at", now, SECOND).alias("lag_seconds"),
        coalesce(is_fresh, lit(False)).alias("is_fresh"),
        zeroifnull("future_rows").alias("future_rows"),
    )


def detect_volume_anomalies(staged: DataFrame) -> DataFrame:
    """Classify each calendar day's volume and count rows, devices and newly missing devices.

    The baseline is the median row count of the preceding week's loads, which is robust to a single
    outlier day.
    """
    daily_volumes = materialize(_compute_daily_volumes(staged), "volumes")
    sorted_counts = sort_array(collect_list("staged_rows"))
    baselines = (
        daily_volumes.withColumn(LOGICAL_DATE, explode_following_days(1, BASELINE_DAYS))
        .groupBy(LOGICAL_DATE)
        .agg(
            sorted_counts[((size(sorted_counts) - 1) / 2).cast("int")].alias(
                "baseline_rows"
            )
        )
    )
    lost_devices = daily_volumes.select(
        date_add(LOGICAL_DATE, 1).alias(LOGICAL_DATE),
        col("leavers").alias("lost_devices"),
    )
    row_count = col("staged_rows")
    baseline = col("baseline_rows")
    finding = (
        when(row_count == 0, "missing")
        .when(baseline.isNull(), "no_baseline")
        .when(row_count < LOW_VOLUME * baseline, "low")
        .when(row_count > HIGH_VOLUME * baseline, "high")
        .otherwise("normal")
    )
    return (
        build_load_calendar(daily_volumes)
        .join(daily_volumes.drop("leavers"), LOGICAL_DATE, "left")
        .join(lost_devices, LOGICAL_DATE, "left")
        .fillna(0)
        .join(baselines, LOGICAL_DATE, "left")
        .withColumn("finding", finding)
    )


def _compute_daily_volumes(staged: DataFrame) -> DataFrame:
    # The first aggregation leaves one row per device and load, so window partitions stay small.
    next_load = lead(LOGICAL_DATE).over(
        Window.partitionBy("device").orderBy(LOGICAL_DATE)
    )
    return (
        staged.groupBy(LOGICAL_DATE, blank_to_null("device_id").alias("device"))
        .count()
        .withColumn("stays", next_load.eqNullSafe(date_add(LOGICAL_DATE, 1)))
        .groupBy(LOGICAL_DATE)
        .agg(
            F.sum("count").alias("staged_rows"),
            count("device").alias("devices"),
            count_if(col("device").isNotNull() & ~col("stays")).alias("leavers"),
        )
    )
