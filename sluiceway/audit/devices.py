"""Reports on per-device data quality and orphan (unregistered) devices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from sluiceway.dataset import LOGICAL_DATE
from sluiceway.functions.numbers import ratio
from sluiceway.functions.text import blank_to_null, is_blank
from sluiceway.operators.fuzzy import match_within_one_edit
from sluiceway.operators.quality import find_orphans, flag_orphans
from sluiceway.operators.ranking import rank_descending
from sluiceway.scratch import materialize
from sluiceway.telemetry import SOURCE_FIELDS, TELEMETRY


def find_orphan_devices(
    staged: DataFrame, master: DataFrame, extracts: DataFrame
) -> DataFrame:
    """Summarize staged device ids missing from the master, flagging those in upstream extracts."""
    orphan_stats = (
        flag_orphans(
            staged.select("device_id", "event_type", LOGICAL_DATE), master, TELEMETRY
        )
        .filter("is_orphan")
        .groupBy("device_id")
        .agg(
            count("*").alias("orphan_rows"),
            count_distinct(LOGICAL_DATE).alias("load_days"),
            F.min(LOGICAL_DATE).alias("first_seen"),
            F.max(LOGICAL_DATE).alias("last_seen"),
            count_distinct(blank_to_null("event_type")).alias("event_types"),
        )
    )
    upstream_ids = extracts.select(
        "device_id", lit(True).alias("known_upstream")
    ).distinct()
    return orphan_stats.join(upstream_ids, "device_id", "left").fillna(
        {"known_upstream": False}
    )


def suggest_device_matches(staged: DataFrame, master: DataFrame) -> DataFrame:
    """Fuzzy-match each orphan device id to the closest registered id within one edit."""
    device_counts = staged.groupBy("device_id").agg(count("*").alias("orphan_rows"))
    orphans = materialize(find_orphans(device_counts, master, TELEMETRY), "orphans")
    matches = match_within_one_edit(orphans, master, "device_id")
    return orphans.join(matches, "device_id", "left").fillna({"candidates": 0})


def build_quality_scorecard(staged: DataFrame, master: DataFrame) -> DataFrame:
    """Count each registered device's staged rows by quality issue and rank by critical rows."""

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("copies")))

    device_stats = (
        staged.groupBy(LOGICAL_DATE, *SOURCE_FIELDS)
        .agg(count("*").alias("copies"))
        .groupBy("device_id")
        .agg(
            F.sum("copies").alias("staged_rows"),
            count_rows_where(
                is_blank("event_timestamp") | is_blank("event_date")
            ).alias("critical_rows"),
            count_rows_where(TELEMETRY.any_malformed()).alias("malformed_rows"),
            count_rows_where(is_blank("metric_value")).alias("blank_metric_rows"),
            F.sum(col("copies") - 1).alias("repeated_rows"),
        )
    )
    scores = (
        master.select("device_id").join(device_stats, "device_id", "left").fillna(0)
    )
    scores = scores.withColumn("critical_ratio", ratio("critical_rows", "staged_rows"))
    return rank_descending(materialize(scores, "scores"), "critical_rows", "worst_rank")
