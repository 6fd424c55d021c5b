"""Validation of staged rows: row-level rules, reject records and the per-load quality gate."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    when,
)

from sluiceway.dataset import LINEAGE_COLUMNS, LOGICAL_DATE, Dataset, Master
from sluiceway.functions.clock import timestamp_ntz_literal
from sluiceway.functions.numbers import ratio
from sluiceway.functions.text import any_of, column
from sluiceway.operators.skew import lookup_join
from sluiceway.operators.sparse_joins import (
    filter_definite_misses,
    filter_possible_matches,
)
from sluiceway.scratch import materialize
from sluiceway.session import fits_broadcast

# The reject reasons for a blank critical field and for a value that violates the core schema.
CRITICAL_NULL = "CRITICAL_NULL"
INVALID_TYPE = "INVALID_TYPE"


def find_orphans(df: DataFrame, master: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the rows whose foreign key is missing from the master. Expects one row per key.

    Keys are compared as exact strings. A blank key is a separate violation and never an orphan.
    """
    foreign_key = dataset.field(dataset.master.referenced_by)
    known_keys = _master_keys(master, dataset.master)
    return df.filter(~foreign_key.blank()).join(
        known_keys, foreign_key.name, "left_anti"
    )


def flag_orphans(df: DataFrame, master: DataFrame, dataset: Dataset) -> DataFrame:
    """Add ``is_orphan``, true where a non-blank foreign key is missing from the master.

    If the master is too large to broadcast, it is joined to the distinct keys only. Orphan keys are
    usually few enough to broadcast, in which case the input rows are not shuffled.
    """
    foreign_key = dataset.field(dataset.master.referenced_by)
    known_keys = _master_keys(master, dataset.master)
    if fits_broadcast(known_keys):
        lookup = known_keys
        is_orphan = col("_listed").isNull() & ~foreign_key.blank()
    else:
        orphan_keys = find_orphans(
            df.select(column(foreign_key.name)).distinct(), master, dataset
        )
        lookup = materialize(orphan_keys, "orphan-keys")
        is_orphan = col("_listed").isNotNull()
    joined = lookup_join(
        df, lookup.withColumn("_listed", lit(True)), [foreign_key.name]
    )
    return joined.withColumn("is_orphan", is_orphan).drop("_listed")


def drop_orphans(df: DataFrame, master: DataFrame, dataset: Dataset) -> DataFrame:
    """Keep the rows whose foreign key is blank or exists in the master."""
    return flag_orphans(df, master, dataset).filter(~col("is_orphan")).drop("is_orphan")


def flag_violations(
    staged: DataFrame, master: DataFrame, dataset: Dataset
) -> DataFrame:
    """Apply all of a dataset's row-level rules in one pass.

    Adds ``is_critical``, ``is_orphan``, ``is_invalid`` and ``is_rejected`` (any of the three). A row
    is invalid only if the dataset quarantines such rows and it has neither of the other violations.
    """
    flagged = flag_orphans(staged, master, dataset).withColumn(
        "is_critical", dataset.any_blank()
    )
    has_violation = col("is_critical") | col("is_orphan")
    is_invalid = (
        ~has_violation & _violates_core_schema(dataset)
        if dataset.quarantine_invalid
        else lit(False)
    )
    return flagged.withColumns(
        {"is_invalid": is_invalid, "is_rejected": has_violation | is_invalid}
    )


def reject_records(flagged: DataFrame, dataset: Dataset, now: datetime) -> DataFrame:
    """Build one reject record per flagged row and reason. Duplicate rows give duplicate records."""
    reasons = array(
        when(col("is_critical"), CRITICAL_NULL),
        when(col("is_orphan"), dataset.master.reject_reason),
        when(col("is_invalid"), INVALID_TYPE),
    )
    records = to_reject_records(
        flagged.filter("is_rejected"), dataset, explode(reasons), now
    )
    return records.filter(col("reject_reason").isNotNull())


def reject_invalid_types(
    staged: DataFrame, dataset: Dataset, now: datetime
) -> DataFrame:
    """Build one reject record per row with malformed fields, listing them in ``bad_fields``."""
    bad_fields = (when(field.malformed(), field.name) for field in dataset.converted)
    malformed = staged.filter(dataset.any_malformed())
    records = to_reject_records(malformed, dataset, lit(INVALID_TYPE), now)
    return records.withColumn("bad_fields", concat_ws(",", *bad_fields))


def to_reject_records(
    df: DataFrame, dataset: Dataset, reason: Column, now: datetime
) -> DataFrame:
    """Project staged rows onto the reject table's schema, dropping any extra source columns."""
    return df.select(
        *map(column, dataset.field_names),
        *LINEAGE_COLUMNS,
        reason.alias("reject_reason"),
        timestamp_ntz_literal(now).alias("rejected_at"),
    )


def exclude_rejected(
    staged: DataFrame, rejects: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the staged rows whose raw key matches no reject record from the same load.

    The anti-join is by key, so a valid row is also dropped if it shares a key with a rejected row.
    Raw keys are compared null-safely, and two formats of the same timestamp do not match. If the
    rejects are too large to broadcast, a bitmap of their keys still lets most rows skip the shuffle.
    """
    join_keys = [LOGICAL_DATE, *keys]
    rejected_keys = rejects.select(*map(column, join_keys)).distinct()
    if fits_broadcast(rejected_keys):
        return lookup_join(
            staged, rejected_keys, join_keys, "left_anti", null_safe=True
        )
    candidates = filter_possible_matches(staged, rejects, *join_keys)
    false_positives = lookup_join(
        candidates, rejected_keys, join_keys, "left_anti", null_safe=True
    )
    return filter_definite_misses(staged, rejects, *join_keys).union(false_positives)


def compute_quality_metrics(
    staged: DataFrame, rejects: DataFrame, dataset: Dataset
) -> DataFrame:
    """Count ``total_rows``, ``null_rows``, ``orphan_rows`` and ``rejected_rows`` per load.

    ``rejected_rows`` counts reject records, so a row with two violations counts twice.
    """
    reason = col("reject_reason")
    return (
        staged.select(LOGICAL_DATE)
        .unionByName(rejects.select(LOGICAL_DATE, reason), allowMissingColumns=True)
        .groupBy(LOGICAL_DATE)
        .agg(
            count_if(reason.isNull()).alias("total_rows"),
            count_if(reason == CRITICAL_NULL).alias("null_rows"),
            count_if(reason == dataset.master.reject_reason).alias("orphan_rows"),
            count(reason).alias("rejected_rows"),
        )
    )


def apply_quality_gate(metrics: DataFrame, max_null_ratio: float) -> DataFrame:
    """Add ``null_ratio`` and ``passed``. Empty loads and loads exactly at the threshold pass."""
    null_ratio = ratio("null_rows", "total_rows")
    return metrics.withColumns(
        {"null_ratio": null_ratio, "passed": null_ratio <= max_null_ratio}
    )


def _master_keys(master: DataFrame, master_spec: Master) -> DataFrame:
    return master.select(column(master_spec.key).alias(master_spec.referenced_by))


def _violates_core_schema(dataset: Dataset) -> Column:
    return any_of(
        field.typed().isNull() if field.name in dataset.required else field.malformed()
        for field in dataset.fields
    )
