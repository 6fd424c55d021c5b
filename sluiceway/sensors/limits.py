"""Per-sensor baseline statistics for range checks, computed by sigma clipping."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    greatest,
    lit,
    stddev_samp,
    try_subtract,
    when,
)

from sluiceway.functions.numbers import UNITS_PER_ONE, exact_units
from sluiceway.operators.skew import HotKeys, lookup_join
from sluiceway.scratch import materialize
from sluiceway.sensors.trends import measured
from sluiceway.telemetry import SENSOR_KEY

# Widens the limits slightly so that rounding errors cannot discard a value exactly on a limit.
_ROUNDING_TOLERANCE = 1 + 1e-10
# Once unconverged sensors hold at most this fraction of the scanned values, materialize that subset
# so that later passes scan less data.
_NARROWING_RATIO = 0.1
# If the range is below this fraction of the values' magnitude, subtracting doubles loses precision.
_NARROW_RANGE_THRESHOLD = 1e-4


def compute_clipped_limits(
    core: DataFrame, sigmas: float = 3.0, max_passes: int = 10
) -> DataFrame:
    """Compute sigma-clipped statistics for each sensor with at least two values.

    Each pass discards values more than ``sigmas`` standard deviations from the mean of the retained
    values; ``rounds`` counts the passes that discarded any. The retained values always form a
    contiguous range, so a pass needs only one row of state per sensor. Converged sensors are
    excluded from later passes.
    """
    values = measured(core).select(*SENSOR_KEY, "metric_value")
    hot_keys = HotKeys.find(values, SENSOR_KEY)
    stats = _compute_statistics(values).withColumn("readings", col("kept_readings"))
    stats = materialize(stats.filter(col("readings") >= 2), "clipping")

    def abs_deviation(column: str) -> Column:
        return F.abs(_offset_from_min(column) - col("mean_above_least"))

    max_deviation = sigmas * _ROUNDING_TOLERANCE * col("stddev_value")
    has_outliers = (
        greatest(abs_deviation("min_value"), abs_deviation("max_value")) > max_deviation
    )
    count_aggs = F.sum("kept_readings"), F.sum(when(has_outliers, col("kept_readings")))
    converged_by_pass, scanned_count = [], None
    while True:
        active_count, unconverged_count, any_narrow_range = stats.agg(
            *count_aggs, bool_or(_has_narrow_range())
        ).first()
        if any_narrow_range:
            stats = materialize(
                _with_exact_moments(stats, values, hot_keys), "clipping"
            )
            active_count, unconverged_count = stats.agg(*count_aggs).first()
        if not unconverged_count or len(converged_by_pass) == max_passes:
            break
        converged_by_pass.append(stats.filter(~has_outliers))
        joined = lookup_join(
            values, stats.filter(has_outliers), SENSOR_KEY, "inner", hot=hot_keys
        )
        inliers = joined.filter(
            _is_within_limits() & (abs_deviation("metric_value") <= max_deviation)
        )
        scanned_count = scanned_count or active_count
        if unconverged_count <= _NARROWING_RATIO * scanned_count:
            inliers = materialize(
                inliers.select(*values.columns, "readings"), "unsettled-values"
            )
            values = inliers.drop("readings")
            scanned_count = unconverged_count
        stats = materialize(_compute_statistics(inliers, "readings"), "clipping")

    pass_results = (
        df.withColumn("rounds", lit(n))
        for n, df in enumerate([*converged_by_pass, stats])
    )
    stat_columns = ["mean_value", "stddev_value", "min_value", "max_value"]
    return reduce(DataFrame.unionByName, pass_results).select(
        *SENSOR_KEY, "readings", "kept_readings", "rounds", *stat_columns
    )


def _compute_statistics(values: DataFrame, *extra_group_columns: str) -> DataFrame:
    metric_double = col("metric_value").cast("double")
    is_constant = F.min(metric_double) == F.max(metric_double)
    mean = when(is_constant, F.min(metric_double)).otherwise(avg(metric_double))
    return values.groupBy(*SENSOR_KEY, *extra_group_columns).agg(
        count("*").alias("kept_readings"),
        mean.alias("mean_value"),
        (mean - F.min(metric_double)).alias("mean_above_least"),
        when(is_constant, 0.0)
        .otherwise(stddev_samp(metric_double))
        .alias("stddev_value"),
        F.min("metric_value").alias("min_value"),
        F.max("metric_value").alias("max_value"),
    )


def _with_exact_moments(
    stats: DataFrame, values: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Recompute the mean offset and stddev of narrow-range sensors using decimal subtraction."""
    narrow_range_stats = stats.filter(_has_narrow_range()).drop(
        "mean_above_least", "stddev_value"
    )
    inliers = lookup_join(
        values, narrow_range_stats, SENSOR_KEY, "inner", hot=hot_keys
    ).filter(_is_within_limits())
    offset = _offset_from_min("metric_value")
    exact_stats = inliers.groupBy(*narrow_range_stats.columns).agg(
        avg(offset).alias("mean_above_least"), stddev_samp(offset).alias("stddev_value")
    )
    return stats.filter(~_has_narrow_range()).unionByName(exact_stats)


def _has_narrow_range() -> Column:
    min_value = col("min_value")
    max_value = col("max_value")
    value_range = max_value.cast("double") - min_value.cast("double")
    return (min_value < max_value) & (
        value_range < _NARROW_RANGE_THRESHOLD * F.abs(min_value.cast("double"))
    )


def _is_within_limits() -> Column:
    return col("metric_value").between(col("min_value"), col("max_value"))


def _offset_from_min(column: str) -> Column:
    offset_units = try_subtract(exact_units(column), exact_units("min_value")).cast(
        "double"
    )
    approx_offset = col(column).cast("double") - col("min_value").cast("double")
    return when(_has_narrow_range(), offset_units / UNITS_PER_ONE).otherwise(
        approx_offset
    )
