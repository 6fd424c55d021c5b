"""Device name and status history (SCD Type 2). The device master holds only current state."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from sluiceway.functions.text import key_present
from sluiceway.operators.merge import dedup_latest
from sluiceway.operators.windows import (
    SlicedWindow,
    lead_row,
    lag_row,
    running_max,
    running_sum,
)
from sluiceway.telemetry import KEY

_TRACKED_COLUMNS = ("device_name", "status")


def build_validity_periods(extracts: DataFrame) -> DataFrame:
    """Build contiguous, non-overlapping validity periods for each device's name and status."""
    changes = _drop_incomplete_changes(extracts.filter(key_present("device_id")))
    window = SlicedWindow.fit(changes, ["device_id"], "updated_at")
    with_previous = window.with_columns(
        _deduplicate_changes(changes), before=lag_row(*_TRACKED_COLUMNS)
    )
    versions = window.with_columns(
        with_previous.filter(~col("before").eqNullSafe(struct(*_TRACKED_COLUMNS))),
        version_no=running_sum(lit(1)),
        successor=lead_row("updated_at"),
    )
    return versions.select(
        "device_id",
        col("version_no").cast("int"),
        *_TRACKED_COLUMNS,
        col("updated_at").alias("valid_from"),
        col("successor.updated_at").alias("valid_to"),
        col("successor").isNull().alias("is_current"),
    )


def attach_status(core: DataFrame, extracts: DataFrame) -> DataFrame:
    """As-of join each reading to its device's latest change at or before the event timestamp.

    Readings and changes are unioned and the latest change is forward-filled, so the cost per device
    scales with the sum of their row counts rather than the product.
    """
    readings = core.select(*KEY, "metric_value", lit(True).alias("is_reading"))
    changes = _deduplicate_changes(
        _drop_incomplete_changes(extracts).drop("device_name")
    ).select(
        "device_id",
        col("updated_at").alias("event_timestamp"),
        lit(False).alias("is_reading"),
        struct("updated_at", "change_id", "status").alias("change"),
    )
    timeline = readings.unionByName(changes, allowMissingColumns=True)
    window = SlicedWindow.fit(timeline, ["device_id"], "event_timestamp", "is_reading")
    return (
        window.with_columns(timeline, last=running_max("change"))
        .filter("is_reading")
        .selectExpr(
            *KEY,
            "metric_value",
            "last.change_id",
            "last.status",
            "last.updated_at AS status_since",
        )
    )


def _drop_incomplete_changes(extracts: DataFrame) -> DataFrame:
    return extracts.dropna(subset=["device_id", "updated_at"])


def _deduplicate_changes(changes: DataFrame) -> DataFrame:
    return dedup_latest(changes, ["device_id", "updated_at"], ["change_id"])
