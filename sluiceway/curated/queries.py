"""Queries that build the curated tables in a sandbox from a snapshot directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sluiceway.curated import device_history, freshness, marts
from sluiceway.curated.refresh import BY_EVENT_DATE, build_mart, load_and_refresh
from sluiceway.curated.star import publish_star_schema
from sluiceway.functions.clock import timestamp_ntz_literal
from sluiceway.sources.snapshot import RUN_TIME, Snapshot
from sluiceway.warehouse import Sandbox

LATEST_READINGS_TIME = datetime(2025, 2, 25, 6)
DEADLINE = datetime(2025, 2, 24, 6)


def curated_daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily aggregates per device and metric, with the device's name and status."""
    snapshot = Snapshot(spark, data_dir)
    daily_stats = marts.daily_figures(snapshot.core, snapshot.master)
    return Sandbox(spark).publish("daily_figures", daily_stats, BY_EVENT_DATE)


def curated_fleet_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish totals for every combination of week, metric and device status."""
    snapshot = Snapshot(spark, data_dir)
    totals = marts.fleet_totals(snapshot.core, snapshot.master)
    return Sandbox(spark).publish("fleet_totals", totals)


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each sensor's latest and previous non-null values."""
    snapshot = Snapshot(spark, data_dir)
    latest_values = marts.get_last_known_values(
        snapshot.core, snapshot.master, LATEST_READINGS_TIME
    )
    return Sandbox(spark).publish("latest_readings", latest_values)


def curated_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a mart, load the latest staged date, and refresh only the affected partitions."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Sandbox(
        spark, staging=snapshot.staging, master=snapshot.master, core=snapshot.core
    )
    mart = build_mart(warehouse)
    staged_dates = warehouse.staged_dates()
    refreshed_dates = (
        load_and_refresh(staged_dates[-1], warehouse, RUN_TIME) if staged_dates else []
    )
    return mart.read().withColumn("refreshed", BY_EVENT_DATE.among(refreshed_dates))


def curated_freshness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a mart from core as of the last deadline and report its lag behind current core."""
    core = Snapshot(spark, data_dir).core
    counts_at_deadline = freshness.reading_counts(
        core.filter(col("updated_at") <= timestamp_ntz_literal(DEADLINE))
    )
    mart = Sandbox(spark).publish("reading_counts", counts_at_deadline, BY_EVENT_DATE)
    return freshness.check_mart_freshness(mart, core, DEADLINE.date())


def curated_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish core as a star schema and return the facts joined to their dimensions."""
    snapshot = Snapshot(spark, data_dir)
    return publish_star_schema(
        snapshot.core, snapshot.master, Sandbox(spark)
    ).flattened()


def master_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an SCD Type 2 device dimension with validity periods."""
    periods = device_history.build_validity_periods(Snapshot(spark, data_dir).extracts)
    return Sandbox(spark).publish("device_history", periods)


def status_at_reading_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each core reading with its device's status as of the event timestamp."""
    snapshot = Snapshot(spark, data_dir)
    return device_history.attach_status(snapshot.core, snapshot.extracts)
