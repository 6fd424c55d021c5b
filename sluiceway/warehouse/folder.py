"""Sidecar metadata files and recovery markers in a table's directory."""

import json
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from sluiceway.sources.filesystem import FileSystem, escape_glob

# During an overwrite, Spark writes to a staging directory, adds a success marker once all files are
# written, moves the partitions into the table one by one, and then deletes the directory.
_SET_ASIDE = ".spark-staging-*"
_COMPLETE = "_SUCCESS"
_RECOVERED = "_RECOVERED"


class TableFolder:
    """The table directory at ``location``, created if it does not exist."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = location
        self._files = FileSystem(spark, location)
        self._files.make_folder(location)

    def partition_times(self, partition_col: str) -> dict[str, int]:
        """Map each value of ``partition_col`` to its directory's modification time."""
        entries = self._files.entries(self.location)
        prefix = f"{partition_col}="
        return {
            n.removeprefix(prefix): mtime
            for n, mtime in entries.items()
            if n.startswith(prefix)
        }

    def foreign_entries(self, partition_col: str) -> list[str]:
        """List the files and non-empty directories that are not ``partition_col`` partitions."""
        other_entries = (
            n
            for n in self._files.entries(self.location)
            if not n.startswith(f"{partition_col}=")
        )
        return sorted(
            n
            for n in other_entries
            if any(self._files.files_under(f"{self.location}/{n}"))
        )

    def has_rows(self) -> bool:
        """Return whether the directory contains any data files."""
        return any(self._files.files_under(self.location))

    def write_note(self, name: str, contents: dict[str, Any]) -> None:
        """Write a small JSON sidecar file to the table directory."""
        self._files.rewrite(f"{self.location}/_{name}.json", json.dumps(contents))

    def read_note(self, name: str) -> dict[str, Any]:
        """Read a JSON sidecar file, returning an empty dict if it is missing or truncated."""
        path = f"{self.location}/_{name}.json"
        return self._read_json(path) if self._files.exists(path) else {}

    def record_columns(self, schema: StructType) -> None:
        """Save the schema for sessions whose catalog does not contain the table.

        Schema evolution only adds columns, so the column count serves as the schema version.
        """
        schema_path = f"{self.location}/_columns-{len(schema):05d}.json"
        if not self._files.exists(schema_path):
            self._files.create(schema_path, schema.json())

    def recorded_columns(self) -> StructType | None:
        """Return the latest fully written schema, or None if there is none."""
        schema_versions = map(
            self._read_json, sorted(self._find("_columns-*.json"), reverse=True)
        )
        return next(map(StructType.fromJson, filter(None, schema_versions)), None)

    def interrupted_swaps(self) -> list[str]:
        """List staging directories with partitions that a failed writer left uncommitted."""
        markers = self._find(f"{_SET_ASIDE}/{_COMPLETE}")
        return [
            staging_dir
            for staging_dir in (
                marker.removesuffix(f"/{_COMPLETE}") for marker in markers
            )
            if any(self._files.files_under(staging_dir))
            and not self._files.exists(f"{staging_dir}/{_RECOVERED}")
        ]

    def mark_recovered(self, staging_dir: str) -> None:
        """Mark an interrupted overwrite as recovered, leaving its staged files in place."""
        self._files.create(f"{staging_dir}/{_RECOVERED}", "")

    def _find(self, pattern: str) -> list[str]:
        return list(
            self._files.modification_times(f"{escape_glob(self.location)}/{pattern}")
        )

    def _read_json(self, path: str) -> dict[str, Any]:
        try:
            with self._files.open_lines(path) as lines:
                return json.loads("".join(lines))
        except ValueError:
            return {}
