"""Builders for test feed files and staged rows. All devices and readings are synthetic."""

import os
from collections.abc import Iterable
from datetime import date, datetime
from functools import reduce
from itertools import count
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from sluiceway.scratch import materialize
from sluiceway.telemetry import SOURCE_FIELDS
from tests.support.frames import create_df

NOW = datetime(2024, 4, 1, 4)
HEADER = ",".join(SOURCE_FIELDS)
STAGING_SCHEMA = (
    "device_id string, event_timestamp string, event_date string, event_type string, "
    "metric_value string, logical_date date, ingestion_ts timestamp_ntz, source_file string"
)

_arrival_seconds = count(1_700_000_000, 60)


def march(day: int) -> date:
    return date(2024, 3, day)


def make_valid_lines(day: date, num_lines: int = 20, value: str = "1.5") -> list[str]:
    """Return valid CSV records for device S01 at one-minute intervals."""
    return [
        f"S01,{day} 08:{minute:02d}:00,{day},TEMP,{value}"
        for minute in range(num_lines)
    ]


def write_feed_file(
    landing_dir: Path, day: date, lines: Iterable[str], header: str = HEADER
) -> str:
    """Write a daily feed file with a later modification time than any written before it."""
    landing_dir.mkdir(parents=True, exist_ok=True)
    path = landing_dir / f"telemetry_{day}.csv"
    path.write_bytes("".join(f"{line}\n" for line in [header, *lines]).encode())
    mtime = next(_arrival_seconds)
    os.utime(path, (mtime, mtime))
    return str(path)


def make_device_master(spark: SparkSession, *device_ids: str) -> DataFrame:
    """Build a device master with every device inactive, which must not affect validation."""
    return create_df(
        spark,
        ((device_id, "inactive") for device_id in device_ids),
        "device_id string, status string",
    )


def staged_rows(spark: SparkSession, lines_by_date: dict[date, list[str]]) -> DataFrame:
    """Build a DataFrame with the staging schema from unquoted CSV records."""
    rows = (
        (*line.split(","), day, NOW, "file")
        for day, lines in lines_by_date.items()
        for line in lines
    )
    return create_df(spark, rows, STAGING_SCHEMA)


def generate_staged_rows(
    spark: SparkSession, offsets_by_date: dict[date, range]
) -> DataFrame:
    """Materialize staged readings for S01 at the given offsets, in seconds, from March 1.

    Each row's metric value is the day of month of its logical date.
    """
    load_dfs = (
        spark.range(offsets.start, offsets.stop, 1, 1).selectExpr(
            "'S01' AS device_id",
            "string(timestampadd(SECOND, id, TIMESTAMP_NTZ '2024-03-01')) AS event_timestamp",
            "'2024-03-01' AS event_date",
            "sha2(string(id), 256) AS event_type",
            f"'{day.day}' AS metric_value",
            f"DATE '{day}' AS logical_date",
            f"TIMESTAMP_NTZ '{NOW}' AS ingestion_ts",
            "'file' AS source_file",
        )
        for day, offsets in offsets_by_date.items()
    )
    return materialize(reduce(DataFrame.union, load_dfs), "staged")
