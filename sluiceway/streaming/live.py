"""Incremental aggregates for live dashboards.

Each micro-batch is pre-aggregated and merged into the affected partitions of a curated table. Rows
store their batch ID, so a batch replayed after a restart is not double-counted. Unlike a stream, a
batch can be aggregated before it is joined to the master table, regardless of that table's size.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    when,
    window,
    zeroifnull,
)

from sluiceway.dataset import LOGICAL_DATE
from sluiceway.functions.casts import cast_timestamp
from sluiceway.functions.clock import DAY, interval
from sluiceway.operators.quality import drop_orphans, flag_orphans, apply_quality_gate
from sluiceway.operators.schema import select_valid_rows
from sluiceway.scratch import materialize, self_contained
from sluiceway.session import create_small_dataframe
from sluiceway.streaming.runner import drain
from sluiceway.warehouse import Partitioning, Table, TableSpec, Warehouse
from sluiceway.warehouse.layers import CURATED

SIGHTING_BUCKETS = 16


def track_quality(staged_df: DataFrame, warehouse: Warehouse) -> Table:
    """Update each load's null ratio and quality gate result as its rows arrive."""
    dataset = warehouse.dataset

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        flagged_df = flag_orphans(batch_df, warehouse.master.read(), dataset)
        return flagged_df.groupBy(LOGICAL_DATE).agg(
            count("*").alias("total_rows"),
            count_if(dataset.any_blank()).alias("null_rows"),
            count_if("is_orphan").alias("orphan_rows"),
            F.max("ingestion_ts").alias("last_ingestion_ts"),
        )

    def add_gate_result(counts_df: DataFrame) -> DataFrame:
        gate_df = apply_quality_gate(counts_df, dataset.max_null_ratio)
        return gate_df.select(
            *counts_df.columns[:-1], "null_ratio", "passed", "last_ingestion_ts"
        )

    merge_funcs = dict(
        total_rows=F.sum, null_rows=F.sum, orphan_rows=F.sum, last_ingestion_ts=F.max
    )
    by_month = Partitioning.by_month_of(LOGICAL_DATE)
    return _IncrementalAggregate(
        "live_quality", by_month, aggregate_batch, merge_funcs, add_gate_result
    ).follow(staged_df, warehouse)


def track_hourly_metrics(staged_df: DataFrame, warehouse: Warehouse) -> Table:
    """Maintain hourly event-time aggregates per metric, updating windows when late data arrives."""
    dataset = warehouse.dataset
    metric = col("metric_value")

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        valid_df = select_valid_rows(
            drop_orphans(batch_df, warehouse.master.read(), dataset), dataset
        )
        window_start = window("event_timestamp", "1 hour")["start"].alias(
            "window_start"
        )
        return valid_df.groupBy(window_start, "event_type").agg(
            count("*").alias("readings"),
            count_if(metric.isNull()).alias("null_metrics"),
            F.min(metric).alias("min_value"),
            F.max(metric).alias("max_value"),
            F.sum(metric.cast("double")).alias("total"),
        )

    def add_average(totals_df: DataFrame) -> DataFrame:
        return totals_df.withColumn(
            "avg_value", expr("try_divide(total, readings - null_metrics)")
        )

    merge_funcs = dict(
        readings=F.sum,
        null_metrics=F.sum,
        min_value=F.min,
        max_value=F.max,
        total=F.sum,
    )
    by_day = Partitioning.by_day_of("window_start")
    return _IncrementalAggregate(
        "live_hours", by_day, aggregate_batch, merge_funcs, add_average
    ).follow(staged_df, warehouse)


def track_last_seen(staged_df: DataFrame, warehouse: Warehouse) -> Table:
    """Track the latest event time for each device ID, including unregistered devices.

    An event time later than the ingestion time indicates clock skew, so that reading is ignored.
    """
    event_ts = col("moment")
    valid_event_ts = when(
        col("device_id").isNotNull() & (event_ts <= col("ingestion_ts")), event_ts
    )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return (
            batch_df.withColumn("moment", cast_timestamp("event_timestamp"))
            .withColumn("sighting", valid_event_ts)
            .fillna({"device_id": ""})
            .groupBy("device_id")
            .agg(
                count("sighting").alias("readings"),
                F.max("sighting").alias("last_event_at"),
                F.max("ingestion_ts").alias("last_ingestion_ts"),
            )
        )

    merge_funcs = dict(readings=F.sum, last_event_at=F.max, last_ingestion_ts=F.max)
    by_device = Partitioning.by_hash_of("device_id", SIGHTING_BUCKETS)
    return _IncrementalAggregate(
        "last_sightings", by_device, aggregate_batch, merge_funcs
    ).follow(staged_df, warehouse)


def classify_freshness(
    last_seen_df: DataFrame, master: DataFrame, max_lag: timedelta = DAY
) -> DataFrame:
    """Label each registered device 'fresh', 'stale' or 'never' as of the latest ingestion time."""
    as_of_ts = last_seen_df.agg(F.max("last_ingestion_ts")).scalar()
    last_event_at = col("last_event_at")
    freshness = when(last_event_at.isNull(), "never").when(
        last_event_at < as_of_ts - interval(max_lag), "stale"
    )
    return master.join(last_seen_df, "device_id", "left").select(
        "device_id",
        zeroifnull("readings").alias("readings"),
        last_event_at,
        freshness.otherwise("fresh").alias("freshness"),
    )


@dataclass(frozen=True)
class _IncrementalAggregate:
    """An aggregate table maintained by merging the partial aggregates of each micro-batch.

    Attributes:
        reduce: Computes a batch's partial aggregates. Output columns that are not in ``figures``
            form the grouping key.
        figures: Maps each aggregate column to the function that merges its partial values.
        derive: Adds derived columns to the merged aggregates.
    """

    name: str
    partitioning: Partitioning
    reduce: Callable[[DataFrame], DataFrame]
    figures: Mapping[str, Callable[[str], Column]]
    derive: Callable[[DataFrame], DataFrame] = lambda df: df

    def follow(self, staged_df: DataFrame, warehouse: Warehouse) -> Table:
        with self_contained(warehouse.spark):
            empty_df = self.reduce(
                create_small_dataframe(warehouse.spark, [], staged_df.schema.toDDL())
            )
        key_cols = tuple(name for name in empty_df.columns if name not in self.figures)

        def merge_partials(partials_df: DataFrame, batch_id: int) -> DataFrame:
            agg_exprs = (
                merge_func(name).alias(name)
                for name, merge_func in self.figures.items()
            )
            merged_df = self.derive(partials_df.groupBy(*key_cols).agg(*agg_exprs))
            return merged_df.withColumn("batch_id", lit(batch_id).cast("long"))

        spec = TableSpec(
            self.name, merge_partials(empty_df, 0).schema, key_cols, self.partitioning
        )
        table = warehouse.table(CURATED, spec)

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            incoming_df = materialize(self.reduce(batch_df), self.name)
            affected_partitions = table.partitions_of(incoming_df)
            existing_df = table.read(affected_partitions)
            if (
                affected_partitions
                and existing_df.filter(col("batch_id") >= batch_id).isEmpty()
            ):
                partials_df = existing_df.select(*incoming_df.columns).union(
                    incoming_df
                )
                table.replace_partitions(
                    merge_partials(partials_df, batch_id), affected_partitions
                )

        drain(staged_df, self.name, warehouse, merge_batch)
        return table
