"""Collect per-stage task counts and shuffle metrics from the Spark event log."""

import json
from collections import defaultdict
from collections.abc import Callable
from pathlib import Path
from tempfile import TemporaryDirectory
from typing import NamedTuple

from pyspark.sql import SparkSession


class Stage(NamedTuple):
    tasks: int
    received_rows: int
    shuffled_rows: int
    shuffled_bytes: int


def collect_stage_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[Stage]:
    """Run ``action`` and return metrics for every stage it triggers, from any thread."""
    task_metrics_by_stage = defaultdict(list)
    for event in _capture_spark_events(spark, action):
        if metrics := event.get("Task Metrics"):
            records_read = metrics["Shuffle Read Metrics"]["Total Records Read"]
            shuffle_write = metrics["Shuffle Write Metrics"]
            counts = (
                1,
                records_read,
                shuffle_write["Shuffle Records Written"],
                shuffle_write["Shuffle Bytes Written"],
            )
            task_metrics_by_stage[event["Stage ID"]].append(counts)
    return [
        Stage(*map(sum, zip(*task_metrics, strict=True)))
        for task_metrics in task_metrics_by_stage.values()
    ]


def _capture_spark_events(
    spark: SparkSession, action: Callable[[], object]
) -> list[dict]:
    """Capture Spark events only while ``action`` runs, as a session-wide log would be very large."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, conf, sc.hadoopConfiguration()
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            action()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        return list(map(json.loads, Path(log_dir, "events").read_bytes().splitlines()))
