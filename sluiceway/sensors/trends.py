"""Time series transformations for charts: resampling and rolling statistics."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence, when, zeroifnull

from sluiceway.functions.clock import (
    DAY,
    HOUR,
    MICROSECOND,
    epoch_micros,
    from_epoch_micros,
    round_down,
    round_up,
)
from sluiceway.operators.windows import (
    SlicedWindow,
    lead_row,
    running_max,
    running_min,
    running_sum,
)
from sluiceway.telemetry import KEY, SENSOR_KEY


def measured(core: DataFrame) -> DataFrame:
    """Return the key columns and ``metric_value`` of readings with a non-null value."""
    return core.filter(col("metric_value").isNotNull()).select(*KEY, "metric_value")


def resample(
    core: DataFrame, step: timedelta = HOUR, max_age: timedelta = 6 * HOUR
) -> DataFrame:
    """Resample each sensor to a fixed time grid, forward-filling values newer than ``max_age``.

    Each reading generates grid times only until the next reading or ``max_age``, so long gaps and
    incorrect device clocks add no extra work.
    """
    readings = measured(core).withColumn("at", epoch_micros("event_timestamp"))
    window = SlicedWindow.fit(readings, SENSOR_KEY, "at")
    fill_start = round_up("at", step)
    fill_end = least(col("successor.at"), col("at") + max_age // MICROSECOND) - 1
    return (
        window.with_columns(readings, successor=lead_row("at"))
        .filter(fill_start <= fill_end)
        .withColumn(
            "grid", explode(sequence(fill_start, fill_end, lit(step // MICROSECOND)))
        )
        .select(
            *SENSOR_KEY,
            from_epoch_micros("grid").alias("grid_time"),
            "metric_value",
            col("event_timestamp").alias("observed_at"),
        )
    )


def compute_rolling_statistics(
    core: DataFrame, window_size: timedelta = DAY
) -> DataFrame:
    """For each reading, compute its sensor's count, min, max and mean over a trailing window.

    A sliding frame is re-aggregated for every row, which is quadratic for a high-volume sensor.
    Instead, time is bucketed into blocks of ``window_size``. A reading's window consists of its own
    block up to that reading, plus the part of the previous block after the same offset. Each value
    is therefore replicated into the next block, where one running aggregate goes forward over the
    original readings (``own_*``) and another goes backward over the replicas (``echo_*``).
    """
    metric = col("metric_value")
    is_original = col("is_own")
    is_original_flags = when(metric.isNull(), lit([True])).otherwise(lit([True, False]))
    block_start = round_down("at", window_size)
    bucketed = (
        core.select(*KEY, metric, epoch_micros("event_timestamp").alias("at"))
        .withColumn("number", metric.cast("double"))
        .withColumn("is_own", explode(is_original_flags))
        .withColumn(
            "block",
            when(is_original, block_start).otherwise(
                block_start + window_size // MICROSECOND
            ),
        )
        .withColumn("offset", col("at") - block_start)
        .drop("at")
    )
    window_functions = {}
    for prefix, condition, reverse in (
        ("own", is_original, False),
        ("echo", ~is_original, True),
    ):
        value = when(condition, metric)
        value_double = when(condition, col("number"))
        window_functions |= {
            f"{prefix}_count": running_sum(
                value_double.isNotNull().cast("long"), reverse=reverse
            ),
            f"{prefix}_sum": running_sum(zeroifnull(value_double), reverse=reverse),
            f"{prefix}_min": running_min(value, reverse=reverse),
            f"{prefix}_max": running_max(value, reverse=reverse),
        }
    window = SlicedWindow.fit(bucketed, [*SENSOR_KEY, "block"], "offset", "is_own")
    return (
        window.with_columns(bucketed, **window_functions)
        .filter(is_original)
        .selectExpr(
            *KEY,
            "metric_value",
            "own_count + echo_count AS window_count",
            "least(own_min, echo_min) AS window_min",
            "greatest(own_max, echo_max) AS window_max",
            "try_divide(own_sum + echo_sum, own_count + echo_count) AS window_avg",
        )
    )
