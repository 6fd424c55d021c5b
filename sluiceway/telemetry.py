"""Built-in dataset configuration: daily sensor readings validated against the device master."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql.types import (
    DateType,
    DecimalType,
    StringType,
    StructType,
    TimestampNTZType,
)

from sluiceway.dataset import LOGICAL_DATE, Dataset, Field, Master

METRIC_TYPE = DecimalType(38, 18)

KEY = ("device_id", "event_timestamp", "event_type")
SENSOR_KEY = ("device_id", "event_type")

# Sort order for versions of the same reading; the version that sorts highest is the latest.
VERSION_ORDER = (LOGICAL_DATE, "ingestion_ts", "metric_value", "event_date")

# A logical date's run starts at 04:00 and must finish by 06:00, both on the following day.
RUN_START = timedelta(days=1, hours=4)
RUN_DEADLINE = timedelta(days=1, hours=6)

DEVICE_MASTER = Master(
    name="device_master",
    schema=StructType()
    .add("device_id", StringType(), nullable=False)
    .add("device_name", StringType())
    .add("status", StringType())
    .add("updated_at", TimestampNTZType()),
    key="device_id",
    referenced_by="device_id",
    reject_reason="ORPHAN_DEVICE",
)

TELEMETRY = Dataset(
    name="telemetry",
    fields=(
        Field("device_id"),
        Field("event_timestamp", TimestampNTZType()),
        Field("event_date", DateType()),
        Field("event_type"),
        Field("metric_value", METRIC_TYPE),
    ),
    key=KEY,
    critical=("device_id", "event_timestamp", "event_date"),
    master=DEVICE_MASTER,
    staging_only=("firmware", "battery_pct", "note"),
    partition_by_day_of="event_timestamp",
)

# The same dataset, configured so that only the quality gate can fail a daily load.
TOLERANT_TELEMETRY = replace(
    TELEMETRY, quarantine_invalid=True, latest_by=VERSION_ORDER
)

SOURCE_FIELDS = TELEMETRY.field_names
