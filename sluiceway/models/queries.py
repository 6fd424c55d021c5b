"""Queries that fit and apply the models on a snapshot directory."""

from pyspark.sql import DataFrame, SparkSession

from sluiceway.models.anomalies import score_staged_readings
from sluiceway.models.daily_cycle import impute_metrics
from sluiceway.models.device_clusters import cluster_devices, fault_shares
from sluiceway.models.event_types import predict_event_types
from sluiceway.models.finish_times import backtest
from sluiceway.sources.snapshot import Snapshot


def metric_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing metric values from each sensor's level and daily cycle."""
    return impute_metrics(Snapshot(spark, data_dir).core)


def event_type_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the metric type of readings loaded with an empty ``event_type``."""
    return predict_event_types(Snapshot(spark, data_dir).core)


def device_quality_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster devices by data quality issues so that shared root causes can be fixed together."""
    snapshot = Snapshot(spark, data_dir)
    return cluster_devices(fault_shares(snapshot.staging, snapshot.master))


def load_finish_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict finish times for the last week's runs and flag those that would miss the deadline."""
    return backtest(Snapshot(spark, data_dir).task_runs)


def staged_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score staged readings for spikes, drift and stuck values against their history in core."""
    snapshot = Snapshot(spark, data_dir)
    return score_staged_readings(snapshot.staging, snapshot.core)
