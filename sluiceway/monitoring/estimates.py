"""Approximate metrics from fixed-size sketches, used to avoid shuffling a whole table."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from sluiceway.dataset import LOGICAL_DATE, Dataset
from sluiceway.functions.numbers import ratio
from sluiceway.functions.text import blank_to_null, key_present
from sluiceway.operators.calendar import explode_following_days
from sluiceway.operators.schema import keyed_rows
from sluiceway.operators.skew import lookup_join
from sluiceway.operators.windows import apply_over_slices, running
from sluiceway.scratch import materialize
from sluiceway.telemetry import TELEMETRY
from sluiceway.warehouse import TableSpec, Warehouse
from sluiceway.warehouse.layers import CURATED

# 2^15 HyperLogLog buckets take 16 KB and have a standard error of 0.6%.
HLL_BITS = 15
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p01": 0.01, "p50": 0.5, "p95": 0.95, "p99": 0.99}
# Sampling this many keys per load estimates the fraction in core with a standard error of 0.25%.
KEY_SAMPLE_SIZE = 40_000


def store_device_sketches(staged: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert one HyperLogLog sketch of device IDs per load and return all stored sketches."""
    sketches = staged.groupBy(LOGICAL_DATE).agg(
        count("*").alias("staged_rows"),
        hll_sketch_agg(blank_to_null("device_id"), HLL_BITS).alias("devices"),
    )
    spec = TableSpec("device_sketches", sketches.schema, (LOGICAL_DATE,))
    table = warehouse.table(CURATED, spec)
    table.upsert(sketches)
    return table.read()


def estimate_active_devices(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct devices from the daily sketches."""
    weekly = (
        sketches.withColumn(LOGICAL_DATE, explode_following_days(0, 6))
        .groupBy(LOGICAL_DATE)
        .agg(hll_sketch_estimate(hll_union_agg("devices")).alias("weekly_devices"))
    )
    cumulative = running("devices", hll_union_agg, _union_unless_empty)
    by_year = sketches.withColumn("year", year(LOGICAL_DATE))
    return (
        apply_over_slices(by_year, [], "year", [LOGICAL_DATE], {"so_far": cumulative})
        .join(weekly, LOGICAL_DATE)
        .select(
            LOGICAL_DATE,
            "staged_rows",
            hll_sketch_estimate("devices").alias("daily_devices"),
            "weekly_devices",
            hll_sketch_estimate("so_far").alias("total_devices"),
        )
    )


def find_heavy_hitter_devices(staged: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the devices that account for at least ``min_share`` of a load's rows.

    False positives are possible, but none below half of ``min_share``. A frequent-items sketch with
    12 / ``min_share`` counters overcounts by less than a quarter of that share.
    """
    top_k = math.ceil(2 / min_share)
    num_counters = math.ceil(12 / min_share)
    top_devices = (
        staged.filter(key_present("device_id"))
        .groupBy(LOGICAL_DATE)
        .agg(
            expr(f"approx_top_k(device_id, {top_k}, {num_counters})").alias("top"),
            count("*").alias("counted_rows"),
        )
    )
    return top_devices.select(
        LOGICAL_DATE, inline("top").alias("device_id", "estimated_rows"), "counted_rows"
    ).filter(col("estimated_rows") >= 0.75 * min_share * col("counted_rows"))


def estimate_metric_quantiles(core: DataFrame) -> DataFrame:
    """Estimate each metric's quantiles per load, to expose unit changes or calibration drift."""
    values = col("metric_value").cast("double")
    percentiles = percentile_approx(values, list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        core.filter(col("metric_value").isNotNull())
        .groupBy(LOGICAL_DATE, "event_type")
        .agg(
            count("*").alias("readings"),
            *(percentiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def estimate_upsert_impact(
    staged: DataFrame,
    core: DataFrame,
    dataset: Dataset = TELEMETRY,
    sample_size: int = KEY_SAMPLE_SIZE,
) -> DataFrame:
    """Estimate each load's distinct keys and how many of them already exist in core.

    A HyperLogLog sketch counts each load's keys. About ``sample_size`` keys with the smallest hashes
    form a bottom-k sample, which is looked up in core. Intersecting with a sketch of core would be
    too inaccurate: its error grows with core, which can be far larger than one load.
    """
    key_hash = xxhash64(*dataset.key).alias("key_hash")
    hashed = keyed_rows(staged, dataset).select(LOGICAL_DATE, key_hash)
    load_sizes = materialize(
        hashed.groupBy(LOGICAL_DATE).agg(
            count("*").alias("keyed_rows"),
            hll_sketch_estimate(hll_sketch_agg("key_hash", HLL_BITS)).alias(
                "estimated_keys"
            ),
        ),
        "load-sizes",
    )
    normalized_hash = col("key_hash") / 2.0**64 + 0.5
    sampled_keys = materialize(
        lookup_join(hashed, load_sizes, [LOGICAL_DATE], "inner")
        .filter(normalized_hash * col("estimated_keys") <= sample_size)
        .select(LOGICAL_DATE, "key_hash")
        .distinct(),
        "smallest-hashes",
    )
    matched_keys = (
        core.select(key_hash).join(sampled_keys, "key_hash", "left_semi").distinct()
    )
    match_rates = (
        sampled_keys.join(
            matched_keys.withColumn("in_core", lit(True)), "key_hash", "left"
        )
        .groupBy(LOGICAL_DATE)
        .agg(ratio(count("in_core"), count("*")).alias("share"))
    )
    existing_count = F.round(zeroifnull("share") * col("estimated_keys")).cast("long")
    return load_sizes.join(match_rates, LOGICAL_DATE, "left").select(
        *load_sizes.columns,
        existing_count.alias("estimated_existing"),
        (col("estimated_keys") - existing_count).alias("estimated_new"),
    )


def _union_unless_empty(sketch: Column, other: Column) -> Column:
    # A union over zero sketches has the default precision, and would downsample ``sketch`` to it.
    return when(hll_sketch_estimate(other) > 0, hll_union(sketch, other)).otherwise(
        sketch
    )
