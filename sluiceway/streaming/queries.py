"""Streaming jobs that replay a snapshot's files or staged rows as micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from sluiceway.scratch import scratch_folder
from sluiceway.sources.landing import LandingFolder
from sluiceway.sources.snapshot import RUN_TIME, Snapshot
from sluiceway.streaming import live, loading
from sluiceway.streaming.catchup import load_new_files
from sluiceway.streaming.inbox import replay
from sluiceway.streaming.sessions import track_sessions
from sluiceway.warehouse import Sandbox


def stream_core_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged stream into core; late data never overwrites a newer version."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Sandbox(spark, master=snapshot.master, core=snapshot.core)
    core = loading.upsert_stream(_staged_stream(snapshot), warehouse, RUN_TIME)
    return core.read().drop("updated_at", "ingestion_ts")


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine orphan rows and rows with blank critical fields, and return the rejects."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Sandbox(spark, master=snapshot.master)
    rejects, _ = loading.quarantine_stream(
        _staged_stream(snapshot), warehouse, RUN_TIME
    )
    return rejects.read().drop("rejected_at", "batch_id")


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate rows within each load, regardless of how late duplicates arrive."""
    return loading.dedup_stream(
        _staged_stream(Snapshot(spark, data_dir)), Sandbox(spark)
    ).read()


def stream_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each load's null ratio and quality gate result, and return the final metrics."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Sandbox(spark, master=snapshot.master)
    return (
        live.track_quality(_staged_stream(snapshot), warehouse).read().drop("batch_id")
    )


def stream_hourly_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each metric over hourly event-time windows and return the final aggregates."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Sandbox(spark, master=snapshot.master)
    return (
        live.track_hourly_metrics(_staged_stream(snapshot), warehouse)
        .read()
        .drop("total", "batch_id")
    )


def stream_device_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track last-seen times and return the freshness status of each registered device."""
    snapshot = Snapshot(spark, data_dir)
    last_seen = live.track_last_seen(_staged_stream(snapshot), Sandbox(spark))
    return live.classify_freshness(last_seen.read(), snapshot.master)


def stream_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each device's readings and return the final sessions."""
    sessions = track_sessions(_staged_stream(Snapshot(spark, data_dir)), Sandbox(spark))
    return sessions.read().drop("batch_id")


def _staged_stream(snapshot: Snapshot) -> DataFrame:
    return replay(snapshot.spark, snapshot.path("telemetry_raw"))
