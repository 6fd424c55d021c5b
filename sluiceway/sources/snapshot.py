"""Read a telemetry platform export: a folder with one ``<name>.parquet`` per table."""

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

# Jobs replayed on a snapshot write this fixed timestamp to their rows, so results are reproducible.
RUN_TIME = datetime(2025, 4, 7, 4)


@dataclass(frozen=True)
class Snapshot:
    """Read-only access to the exported tables."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return a table's path, which may be a single Parquet file or a folder of them."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a snapshot table by name."""
        return self.spark.read.parquet(self.path(name))

    @cached_property
    def staging(self) -> DataFrame:
        """Staged readings: raw strings with lineage columns."""
        return self.table("telemetry_raw")

    @cached_property
    def rejects(self) -> DataFrame:
        """The quarantine table: one record per rejected row and reason."""
        return self.table("telemetry_rejects")

    @cached_property
    def core(self) -> DataFrame:
        """Validated, typed readings, one per key."""
        return self.table("telemetry_core")

    @cached_property
    def master(self) -> DataFrame:
        """Registered devices."""
        return self.table("device_master")

    @cached_property
    def extracts(self) -> DataFrame:
        """Change records extracted from the upstream device registry."""
        return self.table("device_extracts")

    @cached_property
    def feed_files(self) -> DataFrame:
        """Delivered CSV files, one row per file."""
        return self.table("feed_files")

    @cached_property
    def feed_records(self) -> DataFrame:
        """Records from the delivered CSV files."""
        return self.table("feed_records")

    @cached_property
    def task_runs(self) -> DataFrame:
        """Scheduler run history, one row per task attempt."""
        return self.table("task_runs")

    @cached_property
    def task_logs(self) -> DataFrame:
        """Log lines from each task attempt."""
        return self.table("task_logs")
