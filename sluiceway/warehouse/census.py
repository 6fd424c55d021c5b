"""Partition statistics for finding the partitions that contain a date without a full table scan.

Core is partitioned by the day of the event timestamp, but is also queried by logical date and by
reported date. Row counts are cached in a sidecar file, along with each partition directory's
modification time. Only partitions whose modification time has changed are recounted, so writers do
not need to maintain the cache.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from typing import Self

from sluiceway.functions.text import column
from sluiceway.warehouse.table import PartitionValue, Table


@dataclass(frozen=True)
class PartitionRowCounts:
    """Row counts keyed by partition value and then by date column value, both as strings."""

    counts: dict[str, dict[str, int]]

    @classmethod
    def of(
        cls,
        table: Table,
        date_column: str,
        changed_partitions: Iterable[PartitionValue] = (),
    ) -> Self:
        """Refresh and return the cached row counts. ``changed_partitions`` are always recounted."""
        partitioning = table.spec.partitioning
        cache_name = f"rows-by-{date_column}"
        mtimes = table.folder.partition_times(partitioning.column)
        cache = table.folder.read_note(cache_name)
        fresh_partitions = {
            name
            for name, (mtime, _) in cache.items()
            if mtime and mtime == mtimes.get(name)
        }
        fresh_partitions -= set(map(str, changed_partitions))
        counts = {
            name: cache[name][1] if name in fresh_partitions else {} for name in mtimes
        }
        if stale_partitions := set(mtimes) - fresh_partitions:
            group_cols = partitioning.value().alias("place"), column(date_column).alias(
                "day"
            )
            counts_df = (
                table.read(stale_partitions if fresh_partitions else None)
                .groupBy(*group_cols)
                .count()
            )
            formatted_df = counts_df.selectExpr("string(place)", "string(day)", "count")
            for partition, day, row_count in formatted_df.collect():
                counts[partition][day] = row_count
            table.folder.write_note(
                cache_name, {name: (mtimes[name], counts[name]) for name in mtimes}
            )
        return cls(counts)

    def rows_on(self, day: date) -> int:
        """Return the row count for a date across all partitions."""
        return sum(day_counts.get(str(day), 0) for day_counts in self.counts.values())

    def partitions_with(self, days: Iterable[date]) -> list[str]:
        """Return the partitions that contain rows for any of the given dates."""
        target_days = set(map(str, days))
        return [
            name
            for name, day_counts in self.counts.items()
            if not target_days.isdisjoint(day_counts)
        ]
