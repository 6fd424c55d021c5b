"""Bulk transfer to and from a relational database over JDBC."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit, spark_partition_id
from pyspark.sql.readwriter import DataFrameReader

from sluiceway.operators.schema import schema_diff
from sluiceway.scratch import local_folder
from sluiceway.session import (
    estimated_bytes,
    is_single_jvm,
    max_partition_bytes,
    with_fixed_partitions,
)

URL_SETTING = "spark.sluiceway.jdbc.url"
CONNECTIONS_SETTING = "spark.sluiceway.jdbc.connections"

# Rows per round trip, used as both the JDBC batch size and fetch size.
PAGE_ROWS = 5_000
# Maximum write attempts per partition before the transfer is aborted.
MAX_SEND_ATTEMPTS = 3

_TRANSFER_ID = "transfer_id"
_TRANSFER_PART = "transfer_part"

# With row-level locking, Derby keeps a lock per row on the heap until parallel writers commit.
# Table-level locking serializes the writers instead, so the lock wait timeout must be disabled.
_DERBY_SETTINGS = {"derby.storage.rowLocking": "false", "derby.locks.waitTimeout": "-1"}
_DERBY_SHUTDOWN_SQLSTATE = "08006"


@dataclass(frozen=True)
class Database:
    """A database accessed over JDBC.

    Attributes:
        options: Additional options for Spark's JDBC source, such as ``user`` and ``password``.
        connections: The maximum number of concurrent connections.
        quote: The database's identifier quote character.
    """

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    quote: str = '"'

    def insert(self, df: DataFrame, table: str) -> None:
        """Batch-insert rows over parallel connections, creating the table if it does not exist.

        Writes are at-least-once: each task commits independently, so a task that is lost just after
        its commit inserts duplicates when retried.
        """
        (
            df.write.format("jdbc")
            .options(url=self.url, dbtable=table, batchsize=PAGE_ROWS)
            .options(numPartitions=self.connections, **self.options)
            .save(mode="append")
        )

    def append(self, df: DataFrame, table: str) -> int:
        """Insert each row exactly once, even if tasks are retried, and return the row count.

        Two additional columns record each row's transfer ID and partition ID. Any partition whose
        row count in the database differs from the expected count is deleted and rewritten.
        """
        spark = df.sparkSession
        transfer_id = uuid.uuid4().int >> 65
        if estimated_bytes(df) < self.connections * max_partition_bytes(spark):
            df = df.repartition(self.connections)
        tracking_columns = {
            _TRANSFER_ID: lit(transfer_id).cast("long"),
            _TRANSFER_PART: spark_partition_id(),
        }
        pending_df = tagged_df = with_fixed_partitions(df).withColumns(tracking_columns)
        expected_counts = dict(tagged_df.groupBy(_TRANSFER_PART).count().collect())
        expected_total = sum(expected_counts.values())

        partition_column = self._quoted(_TRANSFER_PART)
        from_clause = f"FROM {table} WHERE {self._quoted(_TRANSFER_ID)} = {transfer_id}"
        count_query = f"(SELECT {partition_column}, COUNT(*) AS arrived {from_clause} GROUP BY {partition_column}) counts"
        for _ in range(MAX_SEND_ATTEMPTS):
            self.insert(pending_df, table)
            actual_counts = dict(self._reader(spark, count_query).load().collect())
            failed_partitions = [
                partition_id
                for partition_id, count in expected_counts.items()
                if actual_counts.get(partition_id) != count
            ]
            if not failed_partitions:
                return expected_total
            with self._transaction(spark) as statement:
                statement.execute(
                    f"DELETE {from_clause} AND {partition_column} IN ({', '.join(map(str, failed_partitions))})"
                )
            pending_df = tagged_df.filter(col(_TRANSFER_PART).isin(failed_partitions))
        with self._transaction(spark) as statement:
            statement.execute(f"DELETE {from_clause}")
        actual_total = sum(actual_counts.values())
        raise RuntimeError(
            f"{actual_total} rows arrived instead of {expected_total}; nothing was added"
        )

    def append_widening(self, df: DataFrame, table: str) -> int:
        """Atomically append rows to an existing table, adding any missing columns.

        Tasks load a staging table in parallel using :meth:`append`. A single transaction then
        evolves the target schema and copies the rows, excluding the tracking columns. Returns the
        row count.
        """
        spark = df.sparkSession
        staging_table = f"transfer_{uuid.uuid4().hex[:16]}"
        column_list = ", ".join(map(self._quoted, df.columns))
        tracking_columns = dict.fromkeys(
            [_TRANSFER_ID, _TRANSFER_PART], lit(None).cast("long")
        )
        self.insert(df.limit(0).withColumns(tracking_columns), staging_table)
        try:
            row_count = self.append(df, staging_table)
            target_types = self.column_types(spark, table)
            staging_types = self.column_types(spark, staging_table)
            with self._transaction(spark) as statement:
                for column in schema_diff(df.columns, target_types):
                    statement.execute(
                        f"ALTER TABLE {table} ADD {self._quoted(column)} {staging_types[column]}"
                    )
                statement.execute(
                    f"INSERT INTO {table} ({column_list}) SELECT {column_list} FROM {staging_table}"
                )
        finally:
            with self._transaction(spark) as statement:
                statement.execute(f"DROP TABLE {staging_table}")
        return row_count

    def column_types(self, spark: SparkSession, table: str) -> dict[str, str]:
        """Map a table's column names to their type names, both as reported by the database."""
        with self._transaction(spark) as statement:
            metadata = statement.executeQuery(
                f"SELECT * FROM {table} WHERE 1 = 0"
            ).getMetaData()
            column_indexes = range(1, metadata.getColumnCount() + 1)
            return {
                metadata.getColumnName(i): metadata.getColumnTypeName(i)
                for i in column_indexes
            }

    def renamed(self, table: str, aliases: Mapping[str, str]) -> str:
        """Build a subquery of aliased columns. Spark needs this if two names differ only in case."""
        select_exprs = (
            f"{self._quoted(old)} AS {self._quoted(new)}"
            for old, new in aliases.items()
        )
        return f"(SELECT {', '.join(select_exprs)} FROM {table}) renamed"

    def read_appended(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a table written by :meth:`append`, dropping the tracking columns."""
        return self.read(spark, table, split_by=_TRANSFER_PART).drop(
            _TRANSFER_ID, _TRANSFER_PART
        )

    def read(
        self, spark: SparkSession, table: str, split_by: str | None = None
    ) -> DataFrame:
        """Read a table, in parallel if ``split_by`` names an integer or date partition column.

        Predicate pushdown is disabled because databases may ignore case or trailing spaces, or
        reject comparisons on long text. Enable the ``pushDownPredicate`` option for a database that
        compares strings exactly.
        """
        lower_bound, upper_bound = (
            self._bounds(spark, table, split_by) if split_by else (None, None)
        )
        if lower_bound is None:
            return self._reader(spark, table).load()
        if isinstance(upper_bound, int):
            # Spark caps the number of partitions, and so connections, at upperBound - lowerBound.
            upper_bound = min(upper_bound + 1, 2**63 - 1)
        return (
            self._reader(spark, table)
            .options(partitionColumn=split_by, numPartitions=self.connections)
            .options(lowerBound=lower_bound, upperBound=upper_bound)
            .load()
        )

    def _bounds(self, spark: SparkSession, table: str, column: str) -> Row:
        quoted = self._quoted(column)
        query = f"(SELECT MIN({quoted}) AS lowest, MAX({quoted}) AS highest FROM {table}) bounds"
        return self._reader(spark, query).load().first()

    def _quoted(self, identifier: str) -> str:
        return self.quote + identifier.replace(self.quote, 2 * self.quote) + self.quote

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator[JavaObject]:
        """Yield a JDBC statement, committing on success and rolling back on error."""
        properties = spark._jvm.java.util.Properties()
        properties.putAll(dict(self.options))
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def _reader(self, spark: SparkSession, table: str) -> DataFrameReader:
        return (
            spark.read.format("jdbc")
            .options(
                url=self.url,
                dbtable=table,
                fetchsize=PAGE_ROWS,
                preferTimestampNTZ=True,
            )
            .options(pushDownPredicate=False)
            .options(**self.options)
        )


def get_session_database(spark: SparkSession) -> Database:
    """Return the database configured in ``spark.sluiceway.jdbc.url``.

    A local session without that setting gets a new embedded Derby database. Other processes cannot
    access it, so a cluster must configure an external database. The embedded database uses
    table-level locks: materialize rows before writing them back to their source table, or the job
    will hang.
    """
    if url := spark.conf.get(URL_SETTING, None):
        connections = spark.conf.get(CONNECTIONS_SETTING, str(Database.connections))
        return Database(url, connections=int(connections))
    if not is_single_jvm(spark):
        raise RuntimeError(
            f"set {URL_SETTING} to a database that all executors can reach"
        )
    return _embedded_database(spark)


def _embedded_database(spark: SparkSession) -> Database:
    folder = local_folder(spark, "derby")
    # Derby would otherwise write its log to the working directory.
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{folder}/derby.log"
    )
    url = f"jdbc:derby:{folder}/database"
    with Database(f"{url};create=true")._transaction(spark) as statement:
        for name, value in _DERBY_SETTINGS.items():
            statement.execute(
                f"CALL SYSCS_UTIL.SYSCS_SET_DATABASE_PROPERTY('{name}', '{value}')"
            )
    # Changing the lock granularity requires a restart. Derby raises even on a clean shutdown.
    try:
        spark._jvm.java.sql.DriverManager.getConnection(f"{url};shutdown=true")
    except Py4JJavaError as error:
        if error.java_exception.getSQLState() != _DERBY_SHUTDOWN_SQLSTATE:
            raise
    return Database(url)
