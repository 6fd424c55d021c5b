"""Audits of rejected rows and loads: their causes and remediation status."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnotnull, lit, when

from sluiceway.dataset import LOGICAL_DATE
from sluiceway.functions.numbers import ratio
from sluiceway.functions.text import is_blank, key_present
from sluiceway.operators.calendar import (
    in_logical_dates,
    collect_logical_dates,
    prune_to_matching_days,
)
from sluiceway.operators.quality import drop_orphans, flag_violations, reject_records
from sluiceway.operators.sampling import sample_per_group
from sluiceway.operators.schema import cast_fields
from sluiceway.operators.skew import lookup_join
from sluiceway.scratch import materialize
from sluiceway.telemetry import KEY, SOURCE_FIELDS, TELEMETRY, TOLERANT_TELEMETRY

REVIEW_SAMPLE_SIZE = 25


def shadowed_rows(staged: DataFrame, master: DataFrame) -> DataFrame:
    """Return valid rows that reach neither core nor quarantine, with a ``rejected_twins`` count.

    The upsert excludes by key, so a row is dropped if it shares its key with a rejected row in the
    same load. Both rows have the same device and timestamp, so the only possible reject reason is
    a blank date.
    """
    join_keys = [LOGICAL_DATE, *KEY]
    keyed_rows = staged.filter(
        key_present("device_id") & key_present("event_timestamp")
    )
    blank_date_keys = drop_orphans(
        keyed_rows.filter(is_blank("event_date")).select(*join_keys), master, TELEMETRY
    )
    reject_counts = materialize(
        blank_date_keys.groupBy(*join_keys).agg(count("*").alias("rejected_twins")),
        "twins",
    )
    output_columns = [*SOURCE_FIELDS, LOGICAL_DATE, "source_file"]
    valid_rows = keyed_rows.filter(key_present("event_date")).select(*output_columns)
    return lookup_join(valid_rows, reject_counts, join_keys, "inner", null_safe=True)


def summarize_gate_failures(
    staged: DataFrame,
    by: str = "firmware",
    max_null_ratio: float = TELEMETRY.max_null_ratio,
) -> DataFrame:
    """Break down loads that fail the quality gate by the ``by`` column and by blank field.

    ``passes_without`` marks a group whose removal alone would let its load pass.
    """
    group_counts = materialize(
        staged.groupBy(LOGICAL_DATE, by).agg(
            count("*").alias("staged_rows"),
            count_if(TELEMETRY.any_blank()).alias("critical_rows"),
            count_if(is_blank("device_id")).alias("blank_device_ids"),
            count_if(is_blank("event_timestamp")).alias("blank_timestamps"),
            count_if(is_blank("event_date")).alias("blank_dates"),
        ),
        "gate-groups",
    )
    failed_loads = (
        group_counts.groupBy(LOGICAL_DATE)
        .agg(
            F.sum("staged_rows").alias("all_rows"),
            F.sum("critical_rows").alias("all_critical"),
        )
        .filter(ratio("all_critical", "all_rows") > max_null_ratio)
    )
    remaining_null_ratio = ratio(
        expr("all_critical - critical_rows"), expr("all_rows - staged_rows")
    )
    return lookup_join(group_counts, failed_loads, [LOGICAL_DATE], "inner").select(
        *group_counts.columns,
        ratio("critical_rows", "all_critical").alias("share_of_critical"),
        (remaining_null_ratio <= max_null_ratio).alias("passes_without"),
    )


def sample_rejects_for_review(
    rejects: DataFrame, sample_size: int = REVIEW_SAMPLE_SIZE
) -> DataFrame:
    """Return a deterministic sample stratified by day and reason, with each group's size."""
    group_keys = [LOGICAL_DATE, "reject_reason"]
    records = rejects.select(*SOURCE_FIELDS, *group_keys)
    group_sizes = records.groupBy(*group_keys).agg(count("*").alias("group_records"))
    sampled = sample_per_group(records, group_keys, sample_size)
    return sampled.join(group_sizes, group_keys).select(
        *records.columns, "group_records"
    )


def detect_reject_drift(
    staged: DataFrame, master: DataFrame, rejects: DataFrame
) -> DataFrame:
    """Compare stored rejects with current validation results, per staged load and reason.

    A standalone upsert relies on the stored rejects: a stale record can exclude a valid row from
    core, and a missing one lets an invalid row through. Revalidate such loads before upserting.
    """
    group_keys = [LOGICAL_DATE, "reject_reason"]
    record_columns = [*group_keys, *SOURCE_FIELDS]
    expected = reject_records(
        flag_violations(staged, master, TELEMETRY), TELEMETRY, datetime.min
    )
    stored = rejects.filter(in_logical_dates(collect_logical_dates(staged)))
    return (
        stored.select(*record_columns, lit(True).alias("is_stored"))
        .union(expected.select(*record_columns, lit(False)))
        .groupBy(*record_columns)
        .agg(
            count_if("is_stored").alias("stored"),
            count_if(~col("is_stored")).alias("due"),
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("stored").alias("stored_records"),
            F.sum("due").alias("due_records"),
            F.sum(expr("greatest(stored - due, 0)")).alias("stale_records"),
            F.sum(expr("greatest(due - stored, 0)")).alias("missing_records"),
        )
    )


def summarize_remediation_status(
    rejects: DataFrame, master: DataFrame, core: DataFrame
) -> DataFrame:
    """Count reject records by remediation status, per load and reason.

    A record is resolved if core's row for its key was written at or after the rejection; an older
    row is one that a rejected correction failed to replace. It is replayable if it would now pass
    validation. Otherwise, it is untraceable if its key is incomplete, so only a new file can
    replace it. The remaining records are open: their readings can be requested again by key.
    """
    group_keys = [LOGICAL_DATE, "reject_reason"]
    revalidated = cast_fields(
        flag_violations(rejects, master, TOLERANT_TELEMETRY), TELEMETRY
    )
    grouped = revalidated.groupBy(*group_keys, *KEY, "is_rejected", "rejected_at")
    key_counts = grouped.agg(count("*").alias("records"))
    core_keys = prune_to_matching_days(core, rejects, "event_timestamp").select(
        *KEY, "updated_at"
    )
    has_key = (
        key_present("device_id")
        & isnotnull("event_timestamp")
        & isnotnull("event_type")
    )
    remediation_status = (
        when(col("updated_at") >= col("rejected_at"), "resolved")
        .when(~col("is_rejected"), "replayable")
        .when(~has_key, "untraceable")
        .otherwise("open")
    )

    def count_with_status(status: str) -> Column:
        return F.sum(
            when(remediation_status == status, col("records")).otherwise(0)
        ).alias(f"{status}_records")

    return (
        key_counts.join(core_keys, list(KEY), "left")
        .groupBy(*group_keys)
        .agg(
            F.sum("records").alias("records"),
            *map(count_with_status, ("resolved", "replayable", "untraceable", "open")),
        )
    )
