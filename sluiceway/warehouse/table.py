"""A partitioned Parquet table and its write operations.

Every replacement is a dynamic partition overwrite: Spark writes the new files to a staging
directory and commits the partitions only when the job succeeds. A table can therefore be read and
overwritten in the same job, and a failed job leaves it unchanged. If the application crashes during
the commit, the next job that opens the table completes it. Only one job may use a table at a time.
"""

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, expr, lit
from pyspark.sql.types import StructField, StructType

from sluiceway.errors import ConstraintError, LoadError
from sluiceway.functions.clock import utc_now, timestamp_ntz_literal
from sluiceway.functions.text import quote_name
from sluiceway.operators.constraints import check_not_null, check_unique
from sluiceway.operators.merge import (
    KEY_HASH,
    dedup_latest_sorted,
    upsert,
    with_key_hash,
)
from sluiceway.operators.schema import align_by_name, apply_defaults, schema_diff
from sluiceway.operators.sparse_joins import (
    filter_definite_misses,
    filter_possible_matches,
)
from sluiceway.scratch import materialized
from sluiceway.sources.filesystem import escape_glob
from sluiceway.warehouse.folder import TableFolder

PartitionValue = date | int | str


@dataclass(frozen=True)
class Partitioning:
    """A table's partitioning scheme: by one of its columns, or by a hidden derived column.

    Attributes:
        derived_as: The SQL expression that computes a hidden partition column.
    """

    column: str
    sql_type: str = "date"
    derived_as: str | None = None

    @classmethod
    def by_day_of(cls, time_column: str) -> Self:
        """Partition by the calendar day of a timestamp column."""
        return cls("key_date", "date", f"CAST({quote_name(time_column)} AS DATE)")

    @classmethod
    def by_month_of(cls, time_column: str) -> Self:
        """Partition by the calendar month of a timestamp column."""
        return cls(
            "key_month",
            "date",
            f"trunc(CAST({quote_name(time_column)} AS DATE), 'month')",
        )

    @classmethod
    def by_range_of(cls, number_column: str, width: int) -> Self:
        """Partition by integer range, so increasing keys affect only the last few partitions."""
        return cls("key_range", "bigint", f"{quote_name(number_column)} DIV {width:d}")

    @classmethod
    def by_hash_of(cls, key_column: str, num_buckets: int) -> Self:
        """Partition into evenly sized hash buckets, for keys with no useful ordering."""
        return cls(
            "key_bucket",
            "int",
            f"pmod(hash({quote_name(key_column)}), {num_buckets:d})",
        )

    def value(self) -> Column:
        """Return the expression for a row's partition value."""
        return expr(self.derived_as or quote_name(self.column))

    def among(self, values: Iterable[PartitionValue]) -> Column:
        """Return a predicate that matches stored rows in the given partitions."""
        in_list = ", ".join(f"CAST('{value}' AS {self.sql_type})" for value in values)
        return (
            expr(f"{quote_name(self.column)} IN ({in_list})") if in_list else lit(False)
        )


# A single constant partition, so that unpartitioned tables can also be overwritten safely.
UNPARTITIONED = Partitioning("whole_table", "int", "0")


@dataclass(frozen=True)
class TableSpec:
    """A table definition. Non-nullable columns in ``schema`` are required.

    Attributes:
        audit_column: Defaults to the current time in inserted rows that omit it.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    partitioning: Partitioning = UNPARTITIONED
    audit_column: str | None = None


@dataclass(frozen=True)
class ExternalTable:
    """An externally managed, read-only table that jobs read in place."""

    rows: DataFrame

    def read(self) -> DataFrame:
        """Return all rows."""
        return self.rows


@dataclass(frozen=True)
class Table:
    """A table in the session's catalog, where it can also be queried as ``name``."""

    spark: SparkSession
    name: str
    spec: TableSpec
    folder: TableFolder

    @classmethod
    def open(
        cls, spark: SparkSession, database: str, location: str, spec: TableSpec
    ) -> Self:
        """Open the table, creating it if needed and importing any existing files at ``location``.

        Raises ``LoadError`` if any files cannot be imported, so none is silently ignored.
        """
        name = f"{quote_name(database)}.{quote_name(spec.name)}"
        table = cls(spark, name, spec, TableFolder(spark, location))
        if spark.catalog.tableExists(name):
            table.add_columns(spec.schema)
        else:
            table._create()
        table.recover()
        table._take_over_foreign_files()
        return table

    @property
    def schema(self) -> StructType:
        """The declared columns, followed by any added through schema evolution."""
        declared_names = {*self.spec.schema.names, self.spec.partitioning.column}
        stored_schema = self._stored().schema
        added_fields = [
            field for field in stored_schema if field.name not in declared_names
        ]
        return StructType(
            [*_with_comments(self.spec.schema, stored_schema), *added_fields]
        )

    def read(self, partitions: Iterable[PartitionValue] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        layout = self.spec.partitioning
        # Spark can estimate a partitioned table's size only when a partition filter is applied.
        predicate = (
            f"{layout.column} IS NOT NULL"
            if partitions is None
            else layout.among(partitions)
        )
        return (
            self._stored()
            .filter(predicate)
            .selectExpr(*map(quote_name, self.schema.names))
        )

    def partitions_of(self, df: DataFrame) -> list[PartitionValue]:
        """Return the distinct partition values of ``df``. There is at most one per calendar day."""
        if self.spec.partitioning == UNPARTITIONED:
            return [0]
        return [
            row[0]
            for row in df.select(self.spec.partitioning.value()).distinct().collect()
        ]

    def add_columns(self, fields: Iterable[StructField]) -> None:
        """Add missing columns without rewriting any files. They are null in existing rows."""
        existing_names = set(self._stored().columns)
        if new_fields := [
            field for field in fields if field.name not in existing_names
        ]:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({_column_list(new_fields)})"
            )
            self.folder.record_columns(self.schema)

    def recover(self) -> None:
        """Complete any overwrite whose job succeeded but whose commit was interrupted."""
        for staging_dir in self.folder.interrupted_swaps():
            self.spark.catalog.recoverPartitions(self.name)
            staged_df = self.spark.read.schema(self._stored().schema).parquet(
                escape_glob(staging_dir)
            )
            self._write(staged_df, overwrite=True)
            self.folder.mark_recovered(staging_dir)

    def insert(self, df: DataFrame, now: datetime | None = None) -> None:
        """Append rows. Raises ``ConstraintError`` on a not-null or unique key violation."""
        self.recover()
        if self.spec.audit_column:
            df = apply_defaults(
                df, {self.spec.audit_column: timestamp_ntz_literal(now or utc_now())}
            )
        df = align_by_name(df, self.schema)
        self._check(df, beside_stored=True)
        self.append(df)

    def append(self, df: DataFrame, *, clustered: bool = False) -> None:
        """Append rows atomically, without checking constraints.

        Set ``clustered`` to skip a shuffle if each task's rows already span only a few partitions.
        """
        self.recover()
        self._write(self._arranged(df, clustered), overwrite=False)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[PartitionValue],
        *,
        clustered: bool = False,
    ) -> None:
        """Overwrite the given partitions with ``df``, truncating those that receive no rows."""
        self.recover()
        self._replace(self._arranged(df, clustered), set(map(str, partitions)))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        self.recover()
        self._replace(self._arranged(df, clustered=False), self._stored_partitions())

    def upsert(self, df: DataFrame) -> None:
        """Upsert by key, updating only the columns in ``df``. Keys in ``df`` must be unique."""
        self.recover()
        source_df = align_by_name(df, self.schema)
        target_df = self.read(self.partitions_of(df))
        merged_df = upsert(target_df, source_df, self.spec.key, df.columns)
        self._write(self._arranged(merged_df, clustered=False), overwrite=True)

    def merge_versions(
        self,
        df: DataFrame,
        order_by: Sequence[str] = (),
        partitions: Collection[PartitionValue] | None = None,
        *,
        reduced: bool = False,
    ) -> None:
        """Merge ``df`` into the table, keeping the latest version of each key by ``order_by``.

        ``df`` should have only a few versions per key. Stored rows are null in columns that exist
        only in ``df``, and incoming rows win ties. Partitions that receive only new keys are
        appended to. Partitions with a matching key are rewritten, but only the key hashes of their
        unmatched rows are shuffled. If the job fails between these two writes, rerun it.

        Args:
            partitions: The affected partitions, if known. Saves a pass over ``df``.
            reduced: Whether ``df`` is deduplicated by key and each task's rows span only a few
                partitions. Rows with new keys are then written without a shuffle.
        """
        self.recover()
        layout = self.spec.partitioning
        key_cols = list(self.spec.key)
        affected = set(
            map(str, self.partitions_of(df) if partitions is None else partitions)
        )
        existing = affected & self._stored_partitions()
        source_df = df.withColumns(
            {"_incoming": lit(True), layout.column: layout.value()}
        )

        def align_to_table(versions_df: DataFrame) -> DataFrame:
            return align_by_name(versions_df, self._stored().schema)

        def deduplicate(versions_df: DataFrame) -> DataFrame:
            group_cols = [layout.column, *key_cols]
            order_cols = [*order_by, "_incoming"]
            return align_to_table(
                dedup_latest_sorted(versions_df.drop(KEY_HASH), group_cols, order_cols)
            )

        prepare_inserts = align_to_table if reduced else deduplicate
        if not existing:
            self._write(prepare_inserts(source_df), overwrite=True)
            return
        target_df = with_key_hash(self._stored(), key_cols)
        source_df = with_key_hash(source_df, key_cols)
        target_keys = target_df.filter(layout.among(existing)).select(
            layout.column, KEY_HASH
        )
        # Force a sort-merge join: Spark underestimates the hashes' size and would broadcast millions.
        source_keys = source_df.select(KEY_HASH).hint("merge")
        with materialized(
            target_keys.join(source_keys, KEY_HASH, "left_semi")
        ) as matched_keys:
            matched_partitions = (
                matched_keys.select(col(layout.column).cast("string"))
                .distinct()
                .collect()
            )
            append_partitions = existing - {row[0] for row in matched_partitions}
            if rewrite_partitions := affected - append_partitions:
                base_df = target_df.filter(layout.among(rewrite_partitions))
                updates_df = source_df.filter(layout.among(rewrite_partitions))
                if reduced:
                    base_df, updates_df = base_df.unionByName(
                        updates_df, True
                    ), updates_df.limit(0)
                candidates_df = filter_possible_matches(
                    base_df, matched_keys, KEY_HASH
                ).unionByName(updates_df, True)
                unmatched_df = filter_definite_misses(base_df, matched_keys, KEY_HASH)
                self._write(
                    deduplicate(candidates_df).union(align_to_table(unmatched_df)),
                    overwrite=True,
                )
        if append_partitions:
            self._write(
                prepare_inserts(source_df.filter(layout.among(append_partitions))),
                overwrite=False,
            )

    def _check(self, df: DataFrame, *, beside_stored: bool) -> None:
        if required_cols := [
            field.name for field in self.spec.schema if not field.nullable
        ]:
            null_counts = check_not_null(df, required_cols).first().asDict()
            if violations := {
                name: count for name, count in null_counts.items() if count
            }:
                raise ConstraintError(
                    f"nulls in required columns of {self.spec.name}: {violations}"
                )
        if self.spec.key:
            if beside_stored:
                df = self.read(self.partitions_of(df)).unionByName(df)
            if duplicate_count := check_unique(df, self.spec.key).count():
                raise ConstraintError(
                    f"{duplicate_count} keys of {self.spec.name} would be repeated"
                )

    def _create(self) -> None:
        layout = self.spec.partitioning
        location = self.folder.location
        existing_schema = self.folder.recorded_columns()
        declared_fields = _with_comments(self.spec.schema, existing_schema or ())
        columns_ddl = _column_list(
            [field for field in declared_fields if field.name != layout.column]
        )
        # The overwrite mode is set on the table because insertInto ignores it as a writer option.
        self.spark.sql(
            f"CREATE TABLE {self.name} ({columns_ddl}, {layout.column} {layout.sql_type}) "
            f"USING parquet OPTIONS (partitionOverwriteMode 'dynamic') "
            f"PARTITIONED BY ({layout.column}) LOCATION {sql_string(location)}"
        )
        if self.folder.has_rows() and self.folder.partition_times(layout.column):
            self.spark.catalog.recoverPartitions(self.name)
            # Schema inference is needed only for externally written files.
            existing_schema = (
                existing_schema or self._read_files(f"{layout.column}=*").schema
            )
        self.add_columns(existing_schema or ())
        self.folder.record_columns(self.schema)

    def _take_over_foreign_files(self) -> None:
        """Import Parquet files with a different layout once, leaving the originals in place."""
        state = self.folder.read_note("taken-over")
        imported = state.get("done", [])
        pending = schema_diff(
            self.folder.foreign_entries(self.spec.partitioning.column), imported
        )
        if not pending:
            return
        if pending != state.get("begun") and not self.read().isEmpty():
            raise LoadError(
                f"{self.folder.location} has {pending[:3]} beside its partitions"
            )
        df = self._read_files(*map(escape_glob, pending))
        self._check(align_by_name(df, self.schema), beside_stored=False)
        self.folder.write_note("taken-over", {"done": imported, "begun": pending})
        self.add_columns(df.schema)
        self._write(self._arranged(df, clustered=False), overwrite=True)
        self.folder.write_note("taken-over", {"done": imported + pending})

    def _read_files(self, *patterns: str) -> DataFrame:
        reader = self.spark.read.options(
            mergeSchema=True, basePath=self.folder.location
        )
        return reader.parquet(
            *(f"{escape_glob(self.folder.location)}/{glob}" for glob in patterns)
        )

    def _stored(self) -> DataFrame:
        return self.spark.table(self.name)

    def _stored_partitions(self) -> set[str]:
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return {row[0].partition("=")[2] for row in partition_rows}

    def _arranged(self, df: DataFrame, clustered: bool) -> DataFrame:
        layout = self.spec.partitioning
        with_partition_df = df.withColumn(layout.column, layout.value())
        aligned_df = align_by_name(with_partition_df, self._stored().schema)
        if clustered or layout == UNPARTITIONED:
            return aligned_df
        # Rebalancing coalesces a small partition into one file and splits a large one across many.
        return aligned_df.hint("rebalance", layout.column)

    def _replace(self, aligned_df: DataFrame, partitions: set[str]) -> None:
        partition_col = self.spec.partitioning.column
        stale_partitions = partitions & self._stored_partitions()
        if not stale_partitions:
            self._write(aligned_df, overwrite=True)
            return
        # Cast to string, because an observed date would pass through the JVM's Julian calendar.
        observation = Observation()
        values = collect_set(col(partition_col).cast("string"))
        self._write(
            aligned_df.observe(observation, values.alias("values")), overwrite=True
        )
        # A dynamic overwrite skips partitions with no new rows, so truncate those explicitly.
        nulls = ", ".join(["NULL"] * (len(aligned_df.columns) - 1))
        for value in sorted(stale_partitions - set(observation.get["values"])):
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} PARTITION ({partition_col} = '{value}') "
                f"SELECT {nulls} WHERE false"
            )

    def _write(self, aligned_df: DataFrame, overwrite: bool) -> None:
        aligned_df.write.insertInto(self.name, overwrite)
        # A streaming micro-batch writes through its own session and refreshes only that session.
        self.spark.catalog.refreshTable(self.name)


def sql_string(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _column_list(fields: Sequence[StructField]) -> str:
    def to_ddl(field: StructField) -> str:
        column_ddl = f"{quote_name(field.name)} {field.dataType.simpleString()}"
        comment = field.metadata.get("comment")
        return f"{column_ddl} COMMENT {sql_string(comment)}" if comment else column_ddl

    return ", ".join(map(to_ddl, fields))


def _with_comments(
    fields: StructType, stored: Iterable[StructField]
) -> list[StructField]:
    metadata = {field.name: field.metadata for field in stored}
    return [
        StructField(f.name, f.dataType, f.nullable, metadata.get(f.name))
        for f in fields
    ]
