"""Entry points that run the load jobs against a snapshot directory.

Each function creates a warehouse in the shared scratch directory, runs a job against it and returns
the job's output. The snapshot is never modified.
"""

import uuid
from contextlib import suppress
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull
from pyspark.sql.types import IntegerType

from sluiceway.dataset import LOGICAL_DATE, Dataset, Field
from sluiceway.errors import LoadError
from sluiceway.operators.calendar import (
    date_range,
    in_logical_dates,
    collect_logical_dates,
)
from sluiceway.operators.schema import add_lineage
from sluiceway.plans import loader
from sluiceway.plans.master import sync_master
from sluiceway.plans.order_lines import ORDER_LINES
from sluiceway.plans.repairs import promote_columns, replay_rejects
from sluiceway.plans.resumable import FINISHED, BackfillProgress, resume_backfill
from sluiceway.plans.runs import LOAD_ID, load_as_runs, count_rows_per_run
from sluiceway.plans.setup import (
    init_warehouse,
    rewrite_core,
    build_warehouse_inventory,
)
from sluiceway.plans.source_rules import quarantine_rule_violations, telemetry_rules
from sluiceway.plans.validation import VALIDATION_SCHEMA, quarantine_invalid_types
from sluiceway.plans.withdrawal import UndoLog, roll_back_load
from sluiceway.scratch import scratch_folder
from sluiceway.session import run_concurrently, create_small_dataframe
from sluiceway.sources.jdbc import get_session_database
from sluiceway.sources.landing import LandingFolder
from sluiceway.sources.snapshot import RUN_TIME, Snapshot
from sluiceway.telemetry import TELEMETRY, TOLERANT_TELEMETRY
from sluiceway.warehouse import Sandbox, Table, Warehouse

APPROVED_COLUMNS = (
    Field("firmware"),
    Field("battery_pct", IntegerType(), pattern=r"\d{1,3}"),
)


def validate_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid staged rows and return each date's metrics and quality gate result."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Sandbox(spark, staging=snapshot.staging, master=snapshot.master)
    staged_dates = warehouse.staged_dates()
    dates = date_range(staged_dates[0], staged_dates[-1]) if staged_dates else []
    validations = loader.validate_staged(dates, warehouse, RUN_TIME)
    return create_small_dataframe(
        spark, map(asdict, validations.values()), VALIDATION_SCHEMA
    )


def quarantine_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the staged dates with an existing reject table and return the refreshed table."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Sandbox(spark, staging=snapshot.staging, master=snapshot.master)
    warehouse.rejects.append(snapshot.rejects)
    loader.validate_staged(warehouse.staged_dates(), warehouse, RUN_TIME)
    return warehouse.rejects.read()


def invalid_type_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine staged rows that fail type casting and return them with their invalid fields."""
    warehouse = Sandbox(spark, staging=Snapshot(spark, data_dir).staging)
    rejects_table = quarantine_invalid_types(
        warehouse.staged_dates(), warehouse, RUN_TIME
    )
    return rejects_table.read().drop("rejected_at")


def data_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine staged rows that violate the source's data contract and return the violations."""
    warehouse = Sandbox(spark, staging=Snapshot(spark, data_dir).staging)
    return quarantine_rule_violations(
        warehouse.staged_dates(), warehouse, telemetry_rules()
    ).read()


def upsert_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and upsert the latest staged date, then return the core table."""
    warehouse = _sandbox_with_backlog(Snapshot(spark, data_dir))
    loader.load_staged(warehouse.staged_dates()[-1:], warehouse, RUN_TIME)
    return warehouse.core.read()


def backfill_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and upsert every staged date, then return the core table."""
    warehouse = _sandbox_with_backlog(Snapshot(spark, data_dir))
    loader.backfill_from_staging(date.min, date.max, warehouse, RUN_TIME)
    return warehouse.core.read()


def tolerant_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every staged date and return the core table. Only the quality gate can fail a load."""
    warehouse = _sandbox_with_backlog(Snapshot(spark, data_dir), TOLERANT_TELEMETRY)
    loader.backfill_from_staging(date.min, date.max, warehouse, RUN_TIME)
    return warehouse.core.read()


def rerun_past_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every staged date, then rerun the earliest, overwriting later updates to its keys.

    Returns the core table.
    """
    warehouse = _sandbox_with_backlog(Snapshot(spark, data_dir))
    dates = warehouse.staged_dates()
    loader.load_staged(dates, warehouse, RUN_TIME)
    loader.load_staged(dates[:1], warehouse, RUN_TIME)
    return warehouse.core.read()


def load_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all staged dates, roll back the earliest successful one and return per-key outcomes."""
    warehouse = _sandbox_with_backlog(Snapshot(spark, data_dir))
    UndoLog(warehouse)
    loads = loader.backfill_from_staging(date.min, date.max, warehouse, RUN_TIME)
    loaded_dates = (
        load.logical_date for load in loads if load.status == loader.Status.LOADED
    )
    reopened = Warehouse(spark, warehouse.location)
    return roll_back_load(min(loaded_dates, default=date.max), reopened).drop(
        "updated_at"
    )


def resume_stopped_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a backfill between the validation and upsert of its middle date, then resume it.

    Returns each date's load status, the run that finished it, and its core row count and metric sum.
    """
    snapshot = Snapshot(spark, data_dir)
    sandbox = _sandbox_with_backlog(snapshot)
    dates = sandbox.staged_dates()
    stop_date = dates[len(dates) // 2] if dates else None
    backfill_args = "backlog", date.min, date.max
    resume_backfill(*backfill_args, sandbox, RUN_TIME, stop_before_upsert_of=stop_date)

    reopened = Warehouse(
        spark, sandbox.location, staging=snapshot.staging, master=snapshot.master
    )
    resume_backfill(*backfill_args, reopened, RUN_TIME)

    finished_df = (
        BackfillProgress(reopened, "backlog").read().filter(col("step") == FINISHED)
    )
    core_totals_df = (
        reopened.core.read()
        .groupBy(LOGICAL_DATE)
        .agg(count("*").alias("core_rows"), F.sum("metric_value").alias("metric_sum"))
    )
    return finished_df.join(core_totals_df, LOGICAL_DATE, "left").select(
        LOGICAL_DATE,
        (col("status") == loader.Status.LOADED.value).alias("loaded"),
        col("run_no").alias("finished_in_run"),
        zeroifnull("core_rows").alias("core_rows"),
        "metric_sum",
    )


def configured_load_lineitem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load order lines with orders as the master table, then return their core table."""
    snapshot = Snapshot(spark, data_dir)
    day = RUN_TIME.date()
    staged_df = add_lineage(
        snapshot.table("lineitem"), day, "lineitem.parquet", RUN_TIME
    )
    warehouse = Sandbox(
        spark, ORDER_LINES, staging=staged_df, master=snapshot.table("orders")
    )
    loader.load_staged([day], warehouse, RUN_TIME)
    return warehouse.core.read().drop(LOGICAL_DATE, "updated_at")


def warehouse_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create, populate and reinitialize a warehouse, then return row and null counts per column."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = init_warehouse(spark, scratch_folder(spark, "warehouse"))
    warehouse.staging.add_columns(snapshot.staging.schema)
    run_concurrently(
        spark,
        lambda: warehouse.staging.insert(snapshot.staging),
        lambda: warehouse.rejects.insert(snapshot.rejects),
        lambda: warehouse.master.insert(snapshot.master),
        lambda: warehouse.core.insert(snapshot.core),
    )
    return build_warehouse_inventory(init_warehouse(spark, warehouse.location))


def master_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge registry extracts into the device master and return it with each row's outcome."""
    snapshot = Snapshot(spark, data_dir)
    master = Sandbox(spark).master
    master.append(snapshot.master)
    outcomes_df = sync_master(snapshot.extracts, master, RUN_TIME)
    return (
        master.read().join(outcomes_df, "device_id", "left").fillna({"outcome": "kept"})
    )


def reject_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay orphan readings whose device is now registered and return each reading's outcome."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Sandbox(spark, master=snapshot.master, core=snapshot.core)
    return replay_rejects(snapshot.rejects, warehouse, RUN_TIME)


def evolved_column_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote ``firmware`` and ``battery_pct`` from staging to core, then return the core table."""
    warehouse = _sandbox_with_backlog(Snapshot(spark, data_dir))
    promote_columns(warehouse, APPROVED_COLUMNS, RUN_TIME)
    return warehouse.core.read().drop("updated_at")


def _sandbox_with_backlog(
    snapshot: Snapshot, dataset: Dataset = TELEMETRY
) -> Warehouse:
    return Sandbox(
        snapshot.spark,
        dataset,
        staging=snapshot.staging,
        master=snapshot.master,
        core=snapshot.core,
    )


def _copy_into(staging: Table, rows: DataFrame) -> None:
    staging.add_columns(rows.schema)
    staging.append(rows)
