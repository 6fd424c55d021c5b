"""Detect sensor faults that pass load validation: reporting gaps, stuck values and outliers."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    struct,
    try_multiply,
    try_subtract,
    when,
)

from sluiceway.functions.clock import HOUR, MICROSECOND, SECOND, elapsed
from sluiceway.functions.numbers import UNITS_PER_ONE, exact_abs, exact_units
from sluiceway.operators.quantiles import MEDIAN, with_quantiles
from sluiceway.operators.skew import HotKeys, apply_with_skew_split
from sluiceway.operators.windows import (
    SlicedWindow,
    WindowFunction,
    lead_row,
    lag_row,
    running_max,
    running_min,
    running_sum,
)
from sluiceway.sensors.trends import measured
from sluiceway.telemetry import KEY, SENSOR_KEY


def find_gaps(core: DataFrame, factor: int = 3, min_gap: timedelta = HOUR) -> DataFrame:
    """Find gaps longer than both ``min_gap`` and ``factor`` times the sensor's median interval."""
    gap_micros = col("micros")
    micros_per_second = SECOND // MICROSECOND

    def detect_gaps(readings: DataFrame, hot_keys: HotKeys) -> DataFrame:
        intervals = (
            SlicedWindow.fit(readings, SENSOR_KEY, "gap_end", hot=hot_keys)
            .with_columns(readings, before=lag_row("gap_end"))
            .filter(col("before").isNotNull())
            .selectExpr(*SENSOR_KEY, "before.gap_end AS gap_start", "gap_end")
            .withColumn("micros", elapsed("gap_start", "gap_end"))
        )
        return (
            with_quantiles(intervals, hot_keys, "micros", {"usual": MEDIAN})
            .filter(
                (gap_micros > min_gap // MICROSECOND)
                & (gap_micros > factor * col("usual"))
            )
            .withColumns(
                {
                    "gap_seconds": gap_micros / micros_per_second,
                    "usual_seconds": col("usual") / micros_per_second,
                }
            )
            .select(*SENSOR_KEY, "gap_start", "gap_end", "gap_seconds", "usual_seconds")
        )

    return apply_with_skew_split(
        core.selectExpr(*SENSOR_KEY, "event_timestamp AS gap_end"),
        SENSOR_KEY,
        detect_gaps,
    )


def with_value_runs(
    readings: DataFrame, window: SlicedWindow, **extra_functions: WindowFunction
) -> DataFrame:
    """Annotate each reading with its run of consecutive equal values.

    Adds ``run_start``, ``run_readings`` (the run's length up to this reading), ``run_length`` (its
    total length) and ``ends_run``. Any ``extra_functions`` are computed in the same window pass.
    """
    metric = col("metric_value")
    with_neighbours = window.with_columns(
        readings,
        _before=lag_row("metric_value"),
        _after=lead_row("metric_value"),
        _number=running_sum(lit(1)),
        **extra_functions,
    )
    starts_run = ~col("_before.metric_value").eqNullSafe(metric)
    first_row = running_max(when(starts_run, struct("_number", "event_timestamp")))
    ends_run = ~col("_after.metric_value").eqNullSafe(metric)
    last_row_number = running_min(when(ends_run, col("_number")), reverse=True)
    return (
        window.with_columns(with_neighbours, _first=first_row, _last=last_row_number)
        .withColumns(
            {
                "run_start": col("_first.event_timestamp"),
                "run_readings": col("_number") - col("_first._number") + 1,
                "run_length": col("_last") - col("_first._number") + 1,
                "ends_run": ends_run,
            }
        )
        .drop("_before", "_after", "_number", "_first", "_last")
    )


def find_stuck_runs(core: DataFrame, min_readings: int = 6) -> DataFrame:
    """Find runs of at least ``min_readings`` equal values. Nulls neither count nor break a run."""
    readings = measured(core)
    return (
        with_value_runs(
            readings, SlicedWindow.fit(readings, SENSOR_KEY, "event_timestamp")
        )
        .filter(col("ends_run") & (col("run_readings") >= min_readings))
        .selectExpr(
            *SENSOR_KEY,
            "run_start",
            "event_timestamp AS run_end",
            "metric_value",
            "run_readings AS readings",
        )
    )


def find_outliers(
    core: DataFrame, threshold: int = 6, min_readings: int = 10
) -> DataFrame:
    """Find readings over ``threshold`` median absolute deviations (MAD) from their sensor's median.

    Unlike the mean and standard deviation, the median and MAD are robust to outliers. Sensors with
    fewer than ``min_readings`` values or a MAD of 0 are skipped. The comparison is exact.
    """
    difference = col("difference")
    mad = col("mad")
    # Clamp a difference that overflows 38 digits to the largest representable value.
    abs_deviation = coalesce(exact_abs(difference), lit("9" * 38).cast("decimal(38,0)"))
    deviation = coalesce(
        difference.cast("double") / UNITS_PER_ONE,
        expr("double(metric_value) - double(series_median)"),
    )

    def detect_outliers(readings: DataFrame, hot_keys: HotKeys) -> DataFrame:
        exact_operands = exact_units("metric_value"), exact_units("series_median")
        with_deviations = (
            with_quantiles(
                readings, hot_keys, "metric_value", {"series_median": MEDIAN}
            )
            .filter(col("value_count") >= min_readings)
            .drop("value_count")
            .withColumn("difference", try_subtract(*exact_operands))
            .withColumn("distance", abs_deviation)
        )
        return (
            with_quantiles(with_deviations, hot_keys, "distance", {"mad": MEDIAN})
            .filter((mad > 0) & (col("distance") > try_multiply(mad, lit(threshold))))
            .withColumn("series_mad", mad.cast("double") / UNITS_PER_ONE)
            .withColumn("score", deviation / col("series_mad"))
            .select(*KEY, "metric_value", "series_median", "series_mad", "score")
        )

    return apply_with_skew_split(measured(core), SENSOR_KEY, detect_outliers)
