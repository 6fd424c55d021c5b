"""Feed definitions for the loader: fields, primary key, critical columns and master table."""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column
from pyspark.sql.functions import lit
from pyspark.sql.types import DataType, StringType, StructType

from sluiceway.functions.casts import cast_matching, cast_text
from sluiceway.functions.text import any_of, blank_to_null, column, is_blank

LOGICAL_DATE = "logical_date"
LINEAGE_COLUMNS = (LOGICAL_DATE, "ingestion_ts", "source_file")

TEXT = StringType()


@dataclass(frozen=True)
class Field:
    """A source column that is loaded into core.

    Attributes:
        core_type: The column's type in core.
        staged_type: The column's type in staging. CSV columns are always strings.
        pattern: A regular expression that overrides the default format validation.
        lenient: Convert blank or uncastable values to null without marking the row invalid.
    """

    name: str
    core_type: DataType = TEXT
    staged_type: DataType = TEXT
    pattern: str | None = None
    lenient: bool = False

    @property
    def is_converted(self) -> bool:
        """Whether the value in core can differ from the staged value."""
        return (
            self.lenient
            or self.pattern is not None
            or self.core_type != self.staged_type
        )

    def blank(self) -> Column:
        """Return true where the staged value is null or ''."""
        return (
            is_blank(self.name)
            if self.staged_type == TEXT
            else column(self.name).isNull()
        )

    def typed(self) -> Column:
        """Cast the staged value to its core type, returning null if the cast fails."""
        if self.pattern is not None:
            return cast_matching(self.name, self.pattern, self.core_type)
        if self.staged_type == TEXT:
            text = blank_to_null(self.name) if self.lenient else column(self.name)
            return cast_text(text, self.core_type)
        return column(self.name).try_cast(self.core_type)

    def malformed(self) -> Column:
        """Return true where a non-blank staged value fails to cast, unless the field is lenient."""
        return lit(False) if self.lenient else ~self.blank() & self.typed().isNull()


@dataclass(frozen=True)
class Master:
    """The master data table that each staged row must reference.

    Attributes:
        key: The master table's unique key column.
        referenced_by: The foreign key field in the feed.
        reject_reason: The reason recorded for rows with no match in the master table.
    """

    name: str
    schema: StructType
    key: str
    referenced_by: str
    reject_reason: str


@dataclass(frozen=True)
class Dataset:
    """A feed and its load rules.

    By default, a single uncastable row or duplicate key fails the whole load. Set
    ``quarantine_invalid`` to quarantine invalid rows and ``latest_by`` to deduplicate instead.

    Attributes:
        key: The primary key fields of the core table.
        critical: Fields where a blank value rejects the row and counts toward the quality gate.
        max_null_ratio: The maximum allowed fraction of rows with a blank critical field.
        staging_only: Extra string columns in the initial staging schema, not loaded into core.
        partition_by_day_of: A time field in the key, used to partition core by calendar day.
        partition_by_range_of: An integer key field and the range width of each partition. Used
            when ``partition_by_day_of`` is not set.
        quarantine_invalid: Reject rows that cannot be cast or are missing a required value.
        latest_by: Deduplicate each load by key, keeping the row that sorts last by these columns.
        count_column: A core column that records the load's row count for each key.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    critical: tuple[str, ...]
    master: Master
    max_null_ratio: float = 0.05
    staging_only: tuple[str, ...] = ()
    partition_by_day_of: str | None = None
    partition_by_range_of: tuple[str, int] | None = None
    quarantine_invalid: bool = False
    latest_by: tuple[str, ...] = ()
    count_column: str | None = None

    def __post_init__(self) -> None:
        referenced_fields = {*self.key, *self.critical, self.master.referenced_by}
        referenced_fields |= set(self.latest_by) - set(LINEAGE_COLUMNS)
        if unknown_fields := referenced_fields - set(self.field_names):
            raise ValueError(
                f"{self.name} has no fields named {sorted(unknown_fields)}"
            )
        if not self.key:
            raise ValueError(f"{self.name} needs a key")
        range_field = self.partition_by_range_of and self.partition_by_range_of[0]
        if (self.partition_by_day_of or range_field) not in (None, *self.key):
            raise ValueError(
                "core must be divided by a key field, or an update could move a row"
            )
        if not 0 <= self.max_null_ratio <= 1:
            raise ValueError(
                f"max_null_ratio must lie between 0 and 1, not {self.max_null_ratio}"
            )

    @property
    def field_names(self) -> tuple[str, ...]:
        """The names of all fields, in core column order."""
        return tuple(field.name for field in self.fields)

    @property
    def value_names(self) -> tuple[str, ...]:
        """The names of the non-key fields, which are overwritten on update."""
        return tuple(name for name in self.field_names if name not in self.key)

    @property
    def required(self) -> tuple[str, ...]:
        """The names of the fields that are non-nullable in core."""
        return tuple(
            name for name in self.field_names if name in (*self.key, *self.critical)
        )

    @property
    def converted(self) -> tuple[Field, ...]:
        """The fields that need conversion between staging and core."""
        return tuple(field for field in self.fields if field.is_converted)

    def widened(self, promoted_fields: Iterable[Field]) -> Self:
        """Return a copy with new fields added as lenient, so blank or invalid values become null."""
        new_fields = {
            f.name: replace(f, lenient=True)
            for f in promoted_fields
            if f.name not in self.field_names
        }
        staging_only = tuple(
            name for name in self.staging_only if name not in new_fields
        )
        return replace(
            self, fields=(*self.fields, *new_fields.values()), staging_only=staging_only
        )

    def field(self, name: str) -> Field:
        """Return the field with the given name."""
        return self.fields[self.field_names.index(name)]

    def any_blank(self) -> Column:
        """Return true for staged rows with a blank critical field."""
        return any_of(self.field(name).blank() for name in self.critical)

    def any_malformed(self) -> Column:
        """Return true for staged rows with a malformed value."""
        return any_of(field.malformed() for field in self.converted)
