"""Audit reports that run against a snapshot directory."""

from pyspark.sql import DataFrame, SparkSession

from sluiceway.audit import devices, files, keys, rejects
from sluiceway.audit.columns import suggest_types
from sluiceway.audit.lateness import profile_arrival_delays
from sluiceway.audit.loads import DryRun, find_unbacked_rows
from sluiceway.dataset import LINEAGE_COLUMNS, LOGICAL_DATE
from sluiceway.operators.profile import profile_text_columns
from sluiceway.operators.quality import exclude_rejected
from sluiceway.operators.schema import schema_diff, cast_fields
from sluiceway.sources.snapshot import Snapshot
from sluiceway.telemetry import KEY, SOURCE_FIELDS, TELEMETRY


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report readings received, rejects by reason, load status and core row count per day."""
    snapshot = Snapshot(spark, data_dir)
    return DryRun.of(snapshot.staging, snapshot.master).report(snapshot.core)


def upsert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's core rows before and after its load, and the keys inserted or updated."""
    snapshot = Snapshot(spark, data_dir)
    return DryRun.of(snapshot.staging, snapshot.master).upsert_counts(snapshot.core)


def row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's staged rows by outcome: rejected, dropped, blocked, overwritten or live."""
    snapshot = Snapshot(spark, data_dir)
    return DryRun.of(snapshot.staging, snapshot.master).reconciliation()


def core_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null event types, failed casts and duplicate keys that would abort a day's upsert."""
    snapshot = Snapshot(spark, data_dir)
    violations = DryRun.of(snapshot.staging, snapshot.master).violations()
    return violations.selectExpr(
        LOGICAL_DATE,
        "survivor_rows",
        "null_event_type AS null_types",
        "malformed_event_timestamp AS bad_timestamps",
        "malformed_event_date AS bad_dates",
        "malformed_metric_value AS bad_metrics",
        "repeated_keys",
        "would_abort",
    )


def unbacked_core_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find core rows from a superseded delivery that are missing or invalid in its replacement."""
    snapshot = Snapshot(spark, data_dir)
    return find_unbacked_rows(snapshot.core, snapshot.staging, snapshot.master)


def duplicate_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys within each load, distinguishing exact duplicates from conflicts."""
    return keys.repeated_keys(Snapshot(spark, data_dir).staging)


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate all staged deliveries, keeping the latest version of each reading."""
    return keys.get_latest_versions(Snapshot(spark, data_dir).staging)


def pending_core_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the staged backlog's inserts and updates to core, with old and new values."""
    snapshot = Snapshot(spark, data_dir)
    return keys.get_pending_changes(snapshot.staging, snapshot.master, snapshot.core)


def reading_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each corrected reading's version history across loads and source files."""
    snapshot = Snapshot(spark, data_dir)
    return keys.build_version_history(snapshot.staging, snapshot.core)


def rerun_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each day, list the later days to rerun after it to preserve their corrections."""
    return keys.find_dependent_loads(Snapshot(spark, data_dir).staging)


def exclude_rejected_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows a standalone upsert would select, given the current reject table."""
    snapshot = Snapshot(spark, data_dir)
    staged = snapshot.staging.select(*SOURCE_FIELDS, LOGICAL_DATE)
    return exclude_rejected(staged, snapshot.rejects, KEY)


def silently_dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid rows dropped because they share a key with a rejected row in the same load."""
    snapshot = Snapshot(spark, data_dir)
    return rejects.shadowed_rows(snapshot.staging, snapshot.master)


def gate_failure_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down loads that fail the quality gate by firmware and blank field."""
    return rejects.summarize_gate_failures(Snapshot(spark, data_dir).staging)


def reject_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample quarantined records, stratified by day and reason, for source owners to review."""
    return rejects.sample_rejects_for_review(Snapshot(spark, data_dir).rejects)


def quarantine_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stale and missing reject records per staged day and reason."""
    snapshot = Snapshot(spark, data_dir)
    return rejects.detect_reject_drift(
        snapshot.staging, snapshot.master, snapshot.rejects
    )


def reject_remediation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count resolved, replayable, untraceable and open rejects per day and reason."""
    snapshot = Snapshot(spark, data_dir)
    return rejects.summarize_remediation_status(
        snapshot.rejects, snapshot.master, snapshot.core
    )


def orphan_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unregistered device IDs and their data volume for the device registry's owners."""
    snapshot = Snapshot(spark, data_dir)
    return devices.find_orphan_devices(
        snapshot.staging, snapshot.master, snapshot.extracts
    )


def orphan_match_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely registered device for each misspelled device ID."""
    snapshot = Snapshot(spark, data_dir)
    return devices.suggest_device_matches(snapshot.staging, snapshot.master)


def device_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank registered devices by their data quality issues."""
    snapshot = Snapshot(spark, data_dir)
    return devices.build_quality_scorecard(snapshot.staging, snapshot.master)


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare file headers with staging: known, new, missing, reserved and duplicate columns."""
    snapshot = Snapshot(spark, data_dir)
    columns = snapshot.staging.columns
    return files.audit_headers(snapshot.feed_files, snapshot.feed_records, columns)


def csv_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ragged records, empty lines, embedded line breaks and empty fields per file."""
    snapshot = Snapshot(spark, data_dir)
    return files.audit_records(snapshot.feed_files, snapshot.feed_records)


def file_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each day's file was on time, late, replaced or missing."""
    snapshot = Snapshot(spark, data_dir)
    return files.audit_file_arrivals(
        snapshot.feed_files, snapshot.feed_records, snapshot.staging
    )


def redelivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each newly delivered file against the rows already staged for its day."""
    snapshot = Snapshot(spark, data_dir)
    return files.diff_redeliveries(
        snapshot.staging, snapshot.feed_files, snapshot.feed_records
    )


def typed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast staged rows to core's types, with flags to distinguish malformed values from blanks."""
    return cast_fields(Snapshot(spark, data_dir).staging, TELEMETRY).selectExpr(
        *SOURCE_FIELDS,
        LOGICAL_DATE,
        "malformed_event_timestamp AS timestamp_malformed",
        "malformed_event_date AS date_malformed",
        "malformed_metric_value AS metric_malformed",
    )


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each load's text columns to detect drift that the quality gate misses."""
    staged = Snapshot(spark, data_dir).staging
    return profile_text_columns(
        staged, [LOGICAL_DATE], schema_diff(staged.columns, LINEAGE_COLUMNS)
    )


def promotion_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a core type for each new source column and report on values that would not cast."""
    staged = Snapshot(spark, data_dir).staging
    return suggest_types(
        staged, schema_diff(staged.columns, [*SOURCE_FIELDS, *LINEAGE_COLUMNS])
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the arrival delay, in days, of each load's readings."""
    return profile_arrival_delays(Snapshot(spark, data_dir).staging)
