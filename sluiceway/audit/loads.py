"""Dry run of the staged backlog that simulates loading every date into core, oldest first."""

from dataclasses import dataclass
from datetime import date, datetime
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    lit,
    when,
    zeroifnull,
)

from sluiceway.dataset import LOGICAL_DATE, Dataset
from sluiceway.functions.text import column
from sluiceway.operators.calendar import (
    collect_distinct_days,
    in_day_ranges,
    in_logical_dates,
    collect_logical_dates,
)
from sluiceway.operators.constraints import build_core_candidates, count_load_violations
from sluiceway.operators.quality import (
    exclude_rejected,
    flag_violations,
    apply_quality_gate,
    compute_quality_metrics,
    reject_records,
)
from sluiceway.operators.schema import select_declared_columns, keyed_rows
from sluiceway.plans.loader import Status
from sluiceway.scratch import materialize
from sluiceway.telemetry import TELEMETRY


@dataclass(frozen=True)
class DryRun:
    """Applies the loader's operators to staged rows without modifying any table.

    Only the core rows that the backlog can affect are shuffled, however much history core holds.

    Attributes:
        rejects: The records that validation would quarantine.
        candidates: The rows that pass validation, one per load and typed key.
    """

    dataset: Dataset
    staged: DataFrame
    rejects: DataFrame
    candidates: DataFrame

    @classmethod
    def of(
        cls, staged: DataFrame, master: DataFrame, dataset: Dataset = TELEMETRY
    ) -> Self:
        """Create a dry run, validating the staged rows once for all of its reports."""
        staged = select_declared_columns(staged, dataset)
        records = reject_records(
            flag_violations(staged, master, dataset), dataset, datetime.min
        )
        rejects = materialize(
            records.drop("ingestion_ts", "source_file", "rejected_at"), "rejects"
        )
        accepted_rows = exclude_rejected(staged, rejects, dataset.key)
        candidates = build_core_candidates(accepted_rows, dataset).drop(
            *dataset.value_names
        )
        return cls(dataset, staged, rejects, candidates)

    def violations(self) -> DataFrame:
        """Report each load's quality metrics and the violations that would abort its upsert."""
        return self._violations(self.candidates)

    def report(self, core: DataFrame) -> DataFrame:
        """Report each load's status and its staged, rejected and resulting core row counts."""
        core_counts = (
            self._key_fates(core.filter(in_logical_dates(self._statuses)))
            .groupBy(coalesce("last_write", "core_date").alias(LOGICAL_DATE))
            .count()
        )
        return self._loads.join(core_counts, LOGICAL_DATE, "left").select(
            LOGICAL_DATE,
            col("total_rows").alias("staged_rows"),
            col("null_rows").alias("critical_rejects"),
            "null_ratio",
            col("orphan_rows").alias("orphan_rejects"),
            "status",
            zeroifnull("count").alias("core_rows"),
        )

    def upsert_counts(self, core: DataFrame) -> DataFrame:
        """Count each load's inserts, updates, and core rows with its date just before and after it.

        An existing core row keeps its logical date until the first load that writes its key.
        """
        if time_field := self.dataset.partition_by_day_of:
            partition_filter = in_day_ranges(
                time_field, collect_distinct_days(self._stored_candidates, time_field)
            )
            core = core.filter(partition_filter | in_logical_dates(self._statuses))
        in_core = col("core_date").isNotNull()
        days_until_overwrite = coalesce(datediff("first_write", "core_date"), lit(1))
        counts = (
            self._key_fates(core)
            .groupBy(coalesce("core_date", "first_write").alias(LOGICAL_DATE))
            .agg(
                count_if(in_core & (days_until_overwrite >= 0)).alias("before_count"),
                count_if(in_core & (days_until_overwrite > 0)).alias("untouched"),
                count_if(~in_core).alias("inserted_rows"),
            )
        )
        return (
            self._loads.join(counts, LOGICAL_DATE, "left")
            .fillna(0)
            .select(
                LOGICAL_DATE,
                "before_count",
                (col("untouched") + _written_row_count()).alias("after_count"),
                "inserted_rows",
                (_written_row_count() - col("inserted_rows")).alias("updated_rows"),
            )
        )

    def reconciliation(self) -> DataFrame:
        """Count each load's staged rows by outcome. The six outcomes sum to the staged total."""
        live_counts = (
            self._key_fates()
            .groupBy(col("last_write").alias(LOGICAL_DATE))
            .agg(count("*").alias("live_rows"))
        )
        other_reject_counts = (
            self.rejects.filter(~self.dataset.any_blank())
            .groupBy(LOGICAL_DATE)
            .agg(count("*").alias("other_rejects"))
        )
        return (
            self._loads.join(live_counts, LOGICAL_DATE, "left")
            .join(other_reject_counts, LOGICAL_DATE, "left")
            .fillna(0)
            .select(
                LOGICAL_DATE,
                col("total_rows").alias("staged_rows"),
                col("null_rows").alias("critical_rows"),
                col("other_rejects").alias("orphan_rows"),
                expr(
                    "total_rows - null_rows - other_rejects - survivor_rows AS shadowed_rows"
                ),
                (col("survivor_rows") - _written_row_count()).alias("held_rows"),
                (_written_row_count() - col("live_rows")).alias("superseded_rows"),
                "live_rows",
            )
        )

    def surviving_keys(self) -> DataFrame:
        """Return each load's accepted keys, with ``written`` true if the load would succeed."""
        loaded_days = [
            day for day, status in self._statuses.items() if status == Status.LOADED
        ]
        key_columns = map(column, self.dataset.key)
        return self._stored_candidates.select(
            LOGICAL_DATE, *key_columns, in_logical_dates(loaded_days).alias("written")
        )

    def _violations(self, candidates: DataFrame) -> DataFrame:
        metrics = compute_quality_metrics(self.staged, self.rejects, self.dataset)
        return (
            apply_quality_gate(metrics, self.dataset.max_null_ratio)
            .join(count_load_violations(candidates, self.dataset), LOGICAL_DATE, "left")
            .fillna(0)
            .fillna(False)
        )

    @cached_property
    def _stored_candidates(self) -> DataFrame:
        return materialize(self.candidates, "candidates")

    @cached_property
    def _loads(self) -> DataFrame:
        status = (
            when(~col("passed"), Status.GATE_FAILED.value)
            .when(col("would_abort"), Status.UPSERT_FAILED.value)
            .otherwise(Status.LOADED.value)
        )
        load_results = self._violations(self._stored_candidates).withColumn(
            "status", status
        )
        return materialize(load_results, "loads")

    @cached_property
    def _statuses(self) -> dict[date, str]:
        return dict(self._loads.select(LOGICAL_DATE, "status").collect())

    def _key_fates(self, core: DataFrame | None = None) -> DataFrame:
        """Return each key's initial logical date in core and the first and last load to write it."""
        key_columns = [column(name) for name in self.dataset.key]
        writes = self.surviving_keys().filter("written")
        versions = writes.select(
            *key_columns,
            col(LOGICAL_DATE).alias("write"),
            lit(None).cast("date").alias("core_date"),
        )
        if core is not None:
            existing = core.select(*key_columns, col(LOGICAL_DATE).alias("core_date"))
            versions = versions.unionByName(existing, allowMissingColumns=True)
        return versions.groupBy(*key_columns).agg(
            F.max("core_date").alias("core_date"),
            F.min("write").alias("first_write"),
            F.max("write").alias("last_write"),
        )


def find_unbacked_rows(
    core: DataFrame, staged: DataFrame, master: DataFrame, dataset: Dataset = TELEMETRY
) -> DataFrame:
    """Find core rows that their load, as currently staged, would no longer write.

    Upserts never delete, so these rows remain after their delivery is replaced. ``cause`` is
    'load_failed' if the key passes validation but the load as a whole fails, 'rejected' if the key
    is staged but fails validation, and 'withdrawn' if it is no longer in the load.
    """
    core_rows = core.filter(in_logical_dates(collect_logical_dates(staged)))
    dry_run = DryRun.of(
        staged.filter(in_logical_dates(collect_logical_dates(core_rows))),
        master,
        dataset,
    )
    grain = [LOGICAL_DATE, *dataset.key]
    rejected = keyed_rows(dry_run.rejects, dataset).select(
        *grain, lit("rejected").alias("cause")
    )
    cause = when(~col("written"), "load_failed").otherwise(col("cause"))
    return (
        core_rows.join(dry_run.surviving_keys(), grain, "left")
        .filter(~col("written").eqNullSafe(True))
        .join(rejected.distinct(), grain, "left")
        .select(*dataset.field_names, LOGICAL_DATE, cause.alias("cause"))
        .fillna({"cause": "withdrawn"})
    )


def _written_row_count() -> Column:
    return when(col("status") == Status.LOADED.value, col("survivor_rows")).otherwise(0)
