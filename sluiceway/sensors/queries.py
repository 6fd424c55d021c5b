"""Sensor analysis queries that run against a snapshot folder."""

from pyspark.sql import DataFrame, SparkSession

from sluiceway.sensors import faults, limits, trends
from sluiceway.sources.snapshot import Snapshot


def hourly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all sensors to an hourly grid, forward-filling values less than six hours old."""
    return trends.resample(Snapshot(spark, data_dir).core)


def rolling_day_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its sensor's count, min, max and mean over the trailing 24 hours."""
    return trends.compute_rolling_statistics(Snapshot(spark, data_dir).core)


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps between readings that are long relative to the sensor's median interval."""
    return faults.find_gaps(Snapshot(spark, data_dir).core)


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs in which a sensor repeatedly reported the same value."""
    return faults.find_stuck_runs(Snapshot(spark, data_dir).core)


def metric_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outliers, such as spikes and error codes that were loaded as valid numbers."""
    return faults.find_outliers(Snapshot(spark, data_dir).core)


def clipped_metric_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's baseline statistics after removing outliers by sigma clipping."""
    return limits.compute_clipped_limits(Snapshot(spark, data_dir).core)
