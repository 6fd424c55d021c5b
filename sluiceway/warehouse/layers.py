"""A warehouse of staging, core and curated tables under one root location."""

import hashlib
from collections.abc import Sequence
from datetime import date
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, StructField

from sluiceway.dataset import LOGICAL_DATE, Dataset, Field
from sluiceway.functions.text import quote_name
from sluiceway.operators.calendar import date_literal, collect_logical_dates
from sluiceway.scratch import scratch_folder
from sluiceway.session import run_in_background
from sluiceway.sources.filesystem import FileSystem
from sluiceway.telemetry import TELEMETRY
from sluiceway.warehouse import schemas
from sluiceway.warehouse.column_notes import annotated_field, get_annotations
from sluiceway.warehouse.folder import TableFolder
from sluiceway.warehouse.table import (
    UNPARTITIONED,
    ExternalTable,
    Partitioning,
    Table,
    TableSpec,
    sql_string,
)

STAGING, CORE, CURATED = LAYERS = ("staging", "core", "curated")


class Warehouse:
    """The tables of one dataset. Each is created, or reopened from its files, on first use.

    Args:
        location: Root directory containing the layers.
        dataset: Dataset definition. It is extended with any fields previously promoted to this
            warehouse's core table.
        prefix: Prepended to each layer name to form its database name. With ``""``, the core table
            is ``core.telemetry``. The default is derived from the location, so that one session can
            have several warehouses open.
        staging: External staged data to read instead of the warehouse's own staging table.
        master: External master data, often owned by another team, to read instead of the
            warehouse's own master table.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        dataset: Dataset = TELEMETRY,
        *,
        prefix: str | None = None,
        staging: DataFrame | None = None,
        master: DataFrame | None = None,
    ) -> None:
        self.spark = spark
        self.location = FileSystem(spark, location).qualified(location)
        self.dataset = dataset.widened(self._promoted_fields(dataset.name))
        if prefix is None:
            prefix = f"w{hashlib.sha256(self.location.encode()).hexdigest()[:12]}_"
        else:
            self._check_prefix(prefix)
        self.prefix = prefix
        self._external_staging = staging
        self._external_master = master

    @cached_property
    def staging(self) -> Table | ExternalTable:
        """The staging table of raw ingested rows."""
        if self._external_staging is not None:
            return ExternalTable(self._external_staging)
        return self.table(STAGING, schemas.staging_spec(self.dataset))

    @cached_property
    def rejects(self) -> Table:
        """The quarantine table of rejected rows."""
        return self.table(STAGING, schemas.rejects_spec(self.dataset))

    @cached_property
    def master(self) -> Table | ExternalTable:
        """The master table of registered entities."""
        if self._external_master is not None:
            return ExternalTable(self._external_master)
        return self.table(CORE, schemas.master_spec(self.dataset))

    @cached_property
    def core(self) -> Table:
        """The core table of validated rows."""
        return self._open_core()

    def staged_dates(
        self, start_date: date = date.min, end_date: date = date.max
    ) -> list[date]:
        """Return the logical dates in the inclusive range that have staged rows, oldest first."""
        in_range = col(LOGICAL_DATE).between(
            date_literal(start_date), date_literal(end_date)
        )
        return collect_logical_dates(self.staging.read().filter(in_range))

    def layer(self, layer: str) -> str:
        """Create a layer's database if it does not exist, and return its name."""
        database = self.prefix + layer
        location = f"{self.location}/{layer}"
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_name(database)} LOCATION {sql_string(location)}"
        )
        return database

    def table(self, layer: str, spec: TableSpec) -> Table:
        """Open a table in a layer, creating it if it does not exist."""
        location = f"{self.location}/{layer}/{spec.name}"
        return Table.open(self.spark, self.layer(layer), location, spec)

    def has_table(self, layer: str, name: str) -> bool:
        """Return whether the table's directory exists in this warehouse."""
        return FileSystem(self.spark, self.location).exists(
            f"{self.location}/{layer}/{name}"
        )

    def promote(self, fields: Sequence[Field]) -> None:
        """Promote staged columns to core so that the current and all later loads populate them."""
        self.rejects.add_columns(StructField(f.name, f.staged_type) for f in fields)
        for field in fields:
            annotations = {
                "promoted_from": field.staged_type.simpleString(),
                "pattern": field.pattern,
            }
            self.core.add_columns(
                [annotated_field(field.name, field.core_type, **annotations)]
            )
        self.dataset = self.dataset.widened(fields)

    def publish(
        self, name: str, df: DataFrame, partitioning: Partitioning = UNPARTITIONED
    ) -> DataFrame:
        """Overwrite a curated table with ``df`` and return the stored rows."""
        table = self.table(
            CURATED, TableSpec(name, df.schema, partitioning=partitioning)
        )
        table.replace(df)
        return table.read()

    def _promoted_fields(self, core_name: str) -> list[Field]:
        if not self.has_table(CORE, core_name):
            return []
        schema = TableFolder(
            self.spark, f"{self.location}/{CORE}/{core_name}"
        ).recorded_columns()
        return [
            Field(
                field.name,
                field.dataType,
                DataType.fromDDL(staged_type),
                annotations["pattern"],
            )
            for field in schema or ()
            if (
                staged_type := (annotations := get_annotations(field)).get(
                    "promoted_from"
                )
            )
        ]

    def _check_prefix(self, prefix: str) -> None:
        for layer in LAYERS:
            if self.spark.catalog.databaseExists(database := prefix + layer):
                existing_location = unquote(
                    self.spark.catalog.getDatabase(database).locationUri
                )
                if existing_location != f"{self.location}/{layer}":
                    raise ValueError(
                        f"{database} lies at {existing_location}; choose another prefix"
                    )

    def _open_core(self) -> Table:
        return self.table(CORE, schemas.core_spec(self.dataset))


class Sandbox(Warehouse):
    """A new warehouse in the shared scratch directory, for running a job without modifying inputs.

    ``staging`` and ``master`` are read in place. ``core`` is copied in the background because loads
    modify it. Staging and validation can run concurrently with the copy; the first step that needs
    core blocks until it completes.
    """

    def __init__(
        self,
        spark: SparkSession,
        dataset: Dataset = TELEMETRY,
        *,
        staging: DataFrame | None = None,
        master: DataFrame | None = None,
        core: DataFrame | None = None,
    ) -> None:
        location = scratch_folder(spark, "warehouse")
        super().__init__(spark, location, dataset, staging=staging, master=master)
        self._copying = None
        if core is not None:
            self._copying = run_in_background(
                spark, lambda: self._open_core().append(core)
            )

    @cached_property
    def core(self) -> Table:
        """The core table. Blocks until any background copy completes."""
        if self._copying:
            self._copying.result()
        return self._open_core()
