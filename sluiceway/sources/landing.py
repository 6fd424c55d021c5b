"""Discover a feed's daily files in its landing folder."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_millis

from sluiceway.sources.filesystem import FileSystem, escape_glob

_LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"

# By default, a file stream ignores files over a week older than the newest one it has seen.
MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Delivery:
    """A file delivered for a logical date. ``source_file`` is the name recorded for lineage."""

    logical_date: date
    path: str
    source_file: str


@dataclass(frozen=True)
class LandingFolder:
    """Files named ``<feed>_<YYYY-MM-DD>.csv`` in ``root`` or its immediate subfolders.

    A date may be redelivered in a different folder. Arrival order is determined by modification
    time, and the latest file for a date is its current file.
    """

    spark: SparkSession
    root: str
    feed: str = "telemetry"

    def deliveries(self, logical_date: date | None = None) -> list[Delivery]:
        """List deliveries in arrival order, optionally filtered to one logical date."""
        mtimes = FileSystem(self.spark, self.root).modification_times(
            self._pattern(logical_date)
        )
        return _deliveries_by_arrival(mtimes)

    def current(
        self, start_date: date = date.min, end_date: date = date.max
    ) -> dict[date, Delivery]:
        """Return the latest file for each delivered date in an inclusive range, oldest date first."""
        deliveries = self.deliveries(start_date if start_date == end_date else None)
        latest_by_date = {delivery.logical_date: delivery for delivery in deliveries}
        return {
            day: latest_by_date[day]
            for day in sorted(latest_by_date)
            if start_date <= day <= end_date
        }

    def watch(self, files_per_batch: int) -> DataFrame:
        """Return a stream of file paths and modification times, without reading file contents."""
        return (
            self.spark.readStream.format("binaryFile")
            .schema(_LISTING_SCHEMA)
            .options(maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE)
            .load(self._pattern())
            .select("path", unix_millis("modificationTime"))
        )

    def _pattern(self, logical_date: date | None = None) -> str:
        name = file_name(escape_glob(self.feed), logical_date or "????-??-??")
        return f"{escape_glob(self.root)}/{{{name},*/{name}}}"


def collect_deliveries(batch_df: DataFrame) -> list[Delivery]:
    """Collect the deliveries in a :meth:`LandingFolder.watch` micro-batch, in arrival order."""
    return _deliveries_by_arrival(dict(batch_df.collect()))


def file_name(feed: str, logical_date: date | str) -> str:
    """Return the file name for a feed and logical date."""
    return f"{feed}_{logical_date}.csv"


def _deliveries_by_arrival(mtimes: Mapping[str, int]) -> list[Delivery]:
    paths = sorted(mtimes, key=lambda path: (mtimes[path], path))
    return [
        Delivery(day, path, path) for path in paths if (day := _parse_file_date(path))
    ]


def _parse_file_date(path: str) -> date | None:
    try:
        return date.fromisoformat(re.search(r"(.{10})\.csv\Z", path)[1])
    except ValueError:
        return None
