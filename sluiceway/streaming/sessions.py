"""Incremental sessionization of device readings."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit
from pyspark.sql.types import StructType

from sluiceway.functions.casts import cast_timestamp
from sluiceway.functions.clock import HOUR, epoch_micros, interval, round_down
from sluiceway.functions.text import key_present
from sluiceway.scratch import materialized
from sluiceway.streaming.runner import drain
from sluiceway.warehouse import Partitioning, Table, TableSpec, Warehouse
from sluiceway.warehouse.layers import CURATED

SESSION_GAP = 12 * HOUR

_SESSIONS_SCHEMA = (
    "device_id string, session_start timestamp_ntz, session_end timestamp_ntz, readings bigint, "
    "batch_id bigint"
)
_BY_MONTH = Partitioning.by_month_of("session_end")


def track_sessions(
    staged_df: DataFrame, warehouse: Warehouse, gap: timedelta = SESSION_GAP
) -> Table:
    """Merge each micro-batch into the sessions table and return the table.

    Inactivity longer than ``gap`` ends a session, and a late row can merge two sessions. Spark's
    built-in session windows would emit nothing without a watermark, and would send all of a
    device's rows to one task. Instead, each batch is pre-aggregated into intervals, and only the
    month partitions within ``gap`` of those intervals are rewritten.

    Rewritten rows store the batch ID, so a replayed batch is not double-counted. A replay only
    clears partitions whose sessions have all moved to another month, in case the first attempt
    failed before clearing them.
    """
    spec = TableSpec(
        "device_sessions", StructType.fromDDL(_SESSIONS_SCHEMA), (), _BY_MONTH
    )
    sessions = warehouse.table(CURATED, spec)
    events_df = staged_df.filter(key_present("device_id")).select(
        "device_id", cast_timestamp("event_timestamp").alias("moment")
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(_build_intervals(batch_df, gap)) as intervals_df:
            months, is_replay = _outdated_months(
                sessions.read(), intervals_df, gap, batch_id
            )
            if months:
                merged_df = merge_intervals(
                    sessions.read(months).drop("batch_id").unionByName(intervals_df),
                    gap,
                )
                output_df = merged_df.withColumn("batch_id", lit(batch_id))
                sessions.replace_partitions(
                    output_df.filter(lit(not is_replay)), months
                )

    drain(events_df, spec.name, warehouse, merge_batch)
    return sessions


def merge_intervals(intervals_df: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each device's time intervals that overlap or are at most ``gap`` apart."""
    device_window = Window.partitionBy("device_id").orderBy(
        "session_start", "session_end"
    )
    prev_max_end = F.max("session_end").over(
        device_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.withColumn(
            "opens", col("session_start") > prev_max_end + interval(gap)
        )
        .withColumn("session", count_if("opens").over(device_window))
        .groupBy("device_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("readings").alias("readings"),
        )
        .drop("session")
    )


def _build_intervals(events_df: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate events into one interval per device and time bucket.

    Buckets are ``gap`` wide, so a device's events in one bucket always belong to the same session.
    """
    return (
        events_df.groupBy(
            "device_id", round_down(epoch_micros("moment"), gap).alias("stretch")
        )
        .agg(
            F.min("moment").alias("session_start"),
            F.max("moment").alias("session_end"),
            count("moment").alias("readings"),
        )
        .filter(col("readings") > 0)
        .drop("stretch")
    )


def _outdated_months(
    existing_df: DataFrame, intervals_df: DataFrame, gap: timedelta, batch_id: int
) -> tuple[set[date], bool]:
    """Return the affected months this batch has not yet written, and whether it already wrote any.

    A month is affected if its time range is within ``gap`` of the incoming intervals.
    """
    month_bounds = (
        existing_df.unionByName(intervals_df, allowMissingColumns=True)
        .groupBy(
            _BY_MONTH.value().alias("month"), col("batch_id").isNull().alias("is_new")
        )
        .agg(
            F.min("session_start").alias("start"),
            F.max("session_end").alias("end"),
            bool_or(col("batch_id") >= batch_id).alias("has_batch"),
        )
        .collect()
    )
    written_months = {bounds.month for bounds in month_bounds if bounds.has_batch}
    incoming_bounds = [bounds for bounds in month_bounds if bounds.is_new]
    affected_months = {
        bounds.month
        for bounds in month_bounds
        if any(
            max(bounds.start - new.end, new.start - bounds.end) <= gap
            for new in incoming_bounds
        )
    }
    return affected_months - written_months, bool(written_months)
