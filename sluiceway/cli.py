"""Command-line interface with one subcommand per scheduled or manual task.

Load commands print one line of JSON per load. The exit status is 0 on success and 3 if the data was
rejected, which is not retryable. Any other failure, such as a missing input file, exits with 1.
"""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sluiceway.audit import queries as audit_queries
from sluiceway.curated import queries as curated_queries
from sluiceway.dataset import Field
from sluiceway.errors import LoadError
from sluiceway.functions.clock import utc_now
from sluiceway.models import queries as model_queries
from sluiceway.monitoring import queries as monitoring_queries
from sluiceway.plans import loader
from sluiceway.plans import queries as load_queries
from sluiceway.plans.master import sync_master
from sluiceway.plans.repairs import promote_columns, replay_rejects
from sluiceway.plans.resumable import resume_backfill
from sluiceway.plans.setup import init_warehouse
from sluiceway.plans.staging import stage_file
from sluiceway.plans.withdrawal import UndoLog, roll_back_load
from sluiceway.sensors import queries as sensor_queries
from sluiceway.session import build_session
from sluiceway.sources.landing import LandingFolder
from sluiceway.streaming import queries as streaming_queries
from sluiceway.streaming.catchup import load_new_files
from sluiceway.telemetry import TELEMETRY, TOLERANT_TELEMETRY
from sluiceway.warehouse import Warehouse

SUCCEEDED, FAILED, REFUSED = 0, 1, 3

Command = Callable[[SparkSession, argparse.Namespace], int]

_QUERY_MODULES = (
    load_queries,
    audit_queries,
    monitoring_queries,
    curated_queries,
    sensor_queries,
    model_queries,
    streaming_queries,
)

_ARGUMENTS = {
    "date": {"type": date.fromisoformat, "help": "the logical date, as YYYY-MM-DD"},
    "first": {"type": date.fromisoformat, "help": "the first logical date"},
    "last": {"type": date.fromisoformat, "help": "the last logical date"},
    "file": {"help": "a CSV file with a header"},
    "landing": {"help": "the folder in which the daily files arrive"},
    "extracts": {"help": "a Parquet table of changes from the device register"},
    "columns": {
        "help": "staged columns with their types in core: 'firmware string, battery int'"
    },
    "query": {"help": "its name"},
    "snapshot": {"help": "a folder with one <name>.parquet per table"},
    "--warehouse": {"required": True, "help": "the folder that holds the layers"},
    "--prefix": {
        "help": "put before the layers' database names; '' gives core.telemetry"
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "stamped on rows (default: UTC now)",
    },
    "--mode": {
        "choices": ("replace", "append"),
        "help": "what becomes of a date's staged rows",
    },
    "--max-null-ratio": {
        "type": float,
        "help": "the quality gate's limit (default: 0.05)",
    },
    "--tolerant": {
        "action": "store_true",
        "help": "quarantine untypeable rows, resolve repeats",
    },
    "--undo-log": {
        "action": "store_true",
        "help": "log what loads replace, to allow withdrawals",
    },
    "--resume": {
        "metavar": "NAME",
        "help": "keep progress under this name, and go on from it",
    },
    "--output": {
        "help": "a new folder for the result as Parquet; without it, some rows are shown"
    },
}
_WAREHOUSE_OPTIONS = ("--warehouse", "--prefix", "--run-time")
_VALIDATION_OPTIONS = (*_WAREHOUSE_OPTIONS, "--max-null-ratio", "--tolerant")
_DEFAULTS = {
    "mode": "replace",
    "max_null_ratio": TELEMETRY.max_null_ratio,
    "tolerant": False,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sluiceway").setLevel(logging.INFO)
    try:
        return options.command(build_session("sluiceway"), options)
    except (LoadError, FileNotFoundError) as error:
        print(f"sluiceway: {error}", file=sys.stderr)
        return REFUSED if isinstance(error, LoadError) else FAILED


def get_snapshot_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries that can run against a snapshot directory, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sluiceway", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, command: Command, *arguments: str) -> None:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command, run_time=utc_now(), **_DEFAULTS)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])

    add_command("init", _init, "--warehouse", "--prefix", "--undo-log")
    add_command("sync-master", _sync_master, "extracts", *_WAREHOUSE_OPTIONS)
    add_command("load", _load, "date", "landing", "--mode", *_VALIDATION_OPTIONS)
    add_command("stage", _stage, "date", "file", "--mode", *_WAREHOUSE_OPTIONS)
    add_command("validate", _validate, "date", *_VALIDATION_OPTIONS)
    add_command("upsert", _upsert, "date", "--tolerant", *_WAREHOUSE_OPTIONS)
    add_command(
        "backfill",
        _backfill,
        "first",
        "last",
        "landing",
        "--mode",
        *_VALIDATION_OPTIONS,
    )
    add_command(
        "backfill-staged",
        _backfill_staged,
        "first",
        "last",
        "--resume",
        *_VALIDATION_OPTIONS,
    )
    add_command("catch-up", _catch_up, "landing", *_VALIDATION_OPTIONS)
    add_command("replay-rejects", _replay_rejects, *_WAREHOUSE_OPTIONS)
    add_command("promote", _promote, "columns", *_WAREHOUSE_OPTIONS)
    add_command("withdraw", _withdraw, "date", "--warehouse", "--prefix")
    add_command("query", _query, "query", "snapshot", "--output")
    return parser


def _init(spark: SparkSession, options: argparse.Namespace) -> int:
    """Create the warehouse layers and their tables if they do not exist."""
    warehouse = init_warehouse(spark, options.warehouse, prefix=options.prefix)
    if options.undo_log:
        UndoLog(warehouse)
    return SUCCEEDED


def _sync_master(spark: SparkSession, options: argparse.Namespace) -> int:
    """Merge device registry extracts into the device master."""
    extracts = spark.read.parquet(options.extracts)
    return _report_counts(
        sync_master(extracts, _build_warehouse(spark, options).master, options.run_time)
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> int:
    """Stage, validate and upsert one date's file."""
    source_and_target = LandingFolder(spark, options.landing), _build_warehouse(
        spark, options
    )
    return _report_outcomes(
        [
            loader.run_daily_load(
                options.date, *source_and_target, options.run_time, options.mode
            )
        ]
    )


def _stage(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load one CSV file into staging."""
    staging = _build_warehouse(spark, options).staging
    _print_json(
        asdict(
            stage_file(
                options.date, options.file, staging, options.run_time, options.mode
            )
        )
    )
    return SUCCEEDED


def _validate(spark: SparkSession, options: argparse.Namespace) -> int:
    """Quarantine a staged date's invalid rows and evaluate the quality gate."""
    warehouse = _build_warehouse(spark, options)
    (validation,) = loader.validate_staged(
        [options.date], warehouse, options.run_time
    ).values()
    _print_json(asdict(validation))
    return SUCCEEDED if validation.passed else REFUSED


def _upsert(spark: SparkSession, options: argparse.Namespace) -> int:
    """Upsert a staged date into core using its stored rejects, bypassing the quality gate."""
    warehouse = _build_warehouse(spark, options)
    (upsert,) = loader.upsert_staged(
        [options.date], warehouse, options.run_time
    ).values()
    _print_json(asdict(upsert))
    return REFUSED if upsert.violations else SUCCEEDED


def _backfill(spark: SparkSession, options: argparse.Namespace) -> int:
    """Backfill a date range from source files, continuing after failed dates."""
    date_range = options.first, options.last
    source_and_target = LandingFolder(spark, options.landing), _build_warehouse(
        spark, options
    )
    return _report_outcomes(
        loader.backfill_from_files(
            *date_range, *source_and_target, options.run_time, options.mode
        )
    )


def _backfill_staged(spark: SparkSession, options: argparse.Namespace) -> int:
    """Validate and upsert the staged dates in a range."""
    backfill_args = (
        options.first,
        options.last,
        _build_warehouse(spark, options),
        options.run_time,
    )
    if options.resume:
        return _report_outcomes(resume_backfill(options.resume, *backfill_args))
    return _report_outcomes(loader.backfill_from_staging(*backfill_args))


def _catch_up(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load the files that have arrived since the last catch-up."""
    landing = LandingFolder(spark, options.landing)
    return _report_outcomes(
        load_new_files(landing, _build_warehouse(spark, options), options.run_time)
    )


def _replay_rejects(spark: SparkSession, options: argparse.Namespace) -> int:
    """Replay quarantined readings whose device has since been registered."""
    warehouse = _build_warehouse(spark, options)
    return _report_counts(
        replay_rejects(warehouse.rejects.read(), warehouse, options.run_time)
    )


def _promote(spark: SparkSession, options: argparse.Namespace) -> int:
    """Promote new source columns to core, for already staged rows and all later loads."""
    approved_fields = [
        Field(field.name, field.dataType)
        for field in StructType.fromDDL(options.columns)
    ]
    promote_columns(_build_warehouse(spark, options), approved_fields, options.run_time)
    return SUCCEEDED


def _withdraw(spark: SparkSession, options: argparse.Namespace) -> int:
    """Roll back a date's load from core, preserving rows written by later loads."""
    return _report_counts(
        roll_back_load(options.date, _build_warehouse(spark, options))
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a report or dry-run a job against a snapshot directory without modifying it."""
    queries = get_snapshot_queries()
    if options.query not in queries:
        print(f"sluiceway: choose one of {', '.join(queries)}", file=sys.stderr)
        return FAILED
    result = queries[options.query](spark, options.snapshot)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()
    return SUCCEEDED


def _build_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    base_dataset = TOLERANT_TELEMETRY if options.tolerant else TELEMETRY
    dataset = replace(base_dataset, max_null_ratio=options.max_null_ratio)
    return Warehouse(spark, options.warehouse, dataset, prefix=options.prefix)


def _report_outcomes(outcomes: Iterable[loader.LoadOutcome]) -> int:
    exit_status = SUCCEEDED
    for outcome in outcomes:
        _print_json(asdict(outcome))
        if outcome.failed:
            is_missing = outcome.status == loader.Status.MISSING_FILE
            exit_status = max(exit_status, FAILED if is_missing else REFUSED)
    return exit_status


def _report_counts(df: DataFrame) -> int:
    _print_json(dict(df.groupBy("outcome").count().collect()))
    return SUCCEEDED


def _print_json(payload: dict) -> None:
    print(json.dumps(payload, default=str))
