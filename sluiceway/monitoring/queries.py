"""Monitoring reports that run against a snapshot directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sluiceway.monitoring import completeness, estimates, logs, runs
from sluiceway.sources.snapshot import Snapshot
from sluiceway.warehouse import Sandbox

FRESHNESS_CHECK_TIME = datetime(2025, 2, 24, 6)
DEADLINE_CHECK_TIME = datetime(2025, 2, 24, 7)


def sla_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report validation and upsert steps that missed the 06:00 SLA, with the blocking step."""
    return runs.find_missed_deadlines(
        Snapshot(spark, data_dir).task_runs, DEADLINE_CHECK_TIME
    )


def failed_step_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report steps that failed and were not retried, each with its last logged error."""
    snapshot = Snapshot(spark, data_dir)
    return runs.find_final_failures(snapshot.task_runs, snapshot.task_logs)


def task_run_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failures, retries, timeouts and durations per feed and step."""
    return runs.compute_step_statistics(Snapshot(spark, data_dir).task_runs)


def log_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the load logs into metrics per feed and logical date."""
    snapshot = Snapshot(spark, data_dir)
    return logs.parse_run_metrics(snapshot.task_logs, snapshot.task_runs)


def freshness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each registered device has a reading in core from the last 24 hours."""
    snapshot = Snapshot(spark, data_dir)
    return completeness.check_device_freshness(
        snapshot.core, snapshot.master, FRESHNESS_CHECK_TIME
    )


def load_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing, truncated and duplicated loads, which the quality gate does not catch."""
    return completeness.detect_volume_anomalies(Snapshot(spark, data_dir).staging)


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct devices."""
    sketches = estimates.store_device_sketches(
        Snapshot(spark, data_dir).staging, Sandbox(spark)
    )
    return estimates.estimate_active_devices(sketches)


def approx_heavy_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report devices that account for a disproportionate share of a load's rows."""
    return estimates.find_heavy_hitter_devices(Snapshot(spark, data_dir).staging)


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each metric's quantiles per load."""
    return estimates.estimate_metric_quantiles(Snapshot(spark, data_dir).core)


def approx_upsert_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many of each staged load's keys already exist in core and how many are new."""
    snapshot = Snapshot(spark, data_dir)
    return estimates.estimate_upsert_impact(snapshot.staging, snapshot.core)
