"""A model of each sensor's normal behaviour: a level plus a daily cycle."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    covar_pop,
    expr,
    lit,
    pmod,
    sin,
    var_pop,
)

from sluiceway.functions.clock import DAY, MICROSECOND, epoch_micros
from sluiceway.models.holdout import is_held_out
from sluiceway.operators.quantiles import MEDIAN, with_quantiles
from sluiceway.operators.skew import HotKeys, apply_with_skew_split, lookup_join
from sluiceway.scratch import materialize
from sluiceway.sensors.trends import measured
from sluiceway.telemetry import KEY, SENSOR_KEY

MIN_TRAINING_READINGS = 10

# Values more than this many interquartile ranges from the median are excluded from the fit.
_IQR_MULTIPLIER = 2.5
# Regularises the cycle for sensors with few readings, or with readings at only one time of day.
_RIDGE_PENALTY = 0.25
# A cycle that explains less than this fraction of the variance predicts no better than the median.
_MIN_EXPLAINED_VARIANCE = 0.05


def fit_daily_cycle(
    readings: DataFrame, min_readings: int = MIN_TRAINING_READINGS
) -> DataFrame:
    """Fit a daily cycle for each sensor with at least ``min_readings`` values.

    Spikes and error codes are removed with an IQR filter. A sinusoid with a one-day period is then
    fitted to the inliers by least squares, which needs only covariances and so runs as a plain
    aggregation. Returns ``median``, ``level``, ``cos_term``, ``sin_term`` and ``noise`` (the
    residual standard deviation) per sensor.
    """
    moments = apply_with_skew_split(
        measured(readings), SENSOR_KEY, _compute_inlier_moments
    )
    coefficients = moments.filter(col("value_count") >= min_readings).withColumns(
        {
            "cos_term": expr("(cy * ss - sy * cs) / (cc * ss - cs * cs)"),
            "sin_term": expr("(sy * cc - cy * cs) / (cc * ss - cs * cs)"),
        }
    )
    explained_var = expr("cos_term * cy + sin_term * sy")
    is_cyclic = explained_var > _MIN_EXPLAINED_VARIANCE * col("yy")
    model = coefficients.withColumns(
        {"explained": explained_var, "cyclic": is_cyclic}
    ).selectExpr(
        *SENSOR_KEY,
        "median",
        "double(median) + if(cyclic, y - cos_term * c - sin_term * s, 0) AS level",
        "if(cyclic, cos_term, 0) AS cos_term",
        "if(cyclic, sin_term, 0) AS sin_term",
        "sqrt(greatest(yy - explained, 0)) AS noise",
    )
    return materialize(model, "daily-cycle")


def expected_value() -> Column:
    """Return the prediction at ``event_timestamp`` for readings already joined to their model."""
    angle = _time_of_day_angle()
    return col("level") + col("cos_term") * cos(angle) + col("sin_term") * sin(angle)


def impute_metrics(core: DataFrame) -> DataFrame:
    """Predict values for readings with a null metric and for held-out readings.

    Held-out rows keep their actual value alongside the prediction and the sensor's median, so the
    model can be evaluated against that baseline.
    """
    typed_readings = core.filter(col("event_type") != "").select(*KEY, "metric_value")
    model = fit_daily_cycle(typed_readings.filter(~is_held_out()))
    to_predict = typed_readings.filter(col("metric_value").isNull() | is_held_out())
    return lookup_join(to_predict, model, SENSOR_KEY, "inner").select(
        *typed_readings.columns,
        col("median").alias("baseline_value"),
        expected_value().alias("predicted_value"),
    )


def _compute_inlier_moments(values: DataFrame, hot: HotKeys) -> DataFrame:
    """Compute per-sensor means and covariances, excluding outliers.

    ``y`` is the median-centred value; ``c`` and ``s`` are the cosine and sine of the time of day.
    """
    quartiles = {"q1": Fraction(1, 4), "median": MEDIAN, "q3": Fraction(3, 4)}
    return (
        with_quantiles(values, hot, "metric_value", quartiles)
        .withColumns(
            {
                "y": expr("double(metric_value) - double(median)"),
                "angle": _time_of_day_angle(),
            }
        )
        .filter(f"abs(y) <= {_IQR_MULTIPLIER} * (double(q3) - double(q1))")
        .withColumns({"c": cos("angle"), "s": sin("angle")})
        .groupBy(*SENSOR_KEY, "value_count", "median")
        .agg(
            *(avg(name).alias(name) for name in "csy"),
            *(
                (var_pop(name) + _RIDGE_PENALTY / count("*")).alias(name * 2)
                for name in "cs"
            ),
            *(covar_pop(*pair).alias(pair) for pair in ("cs", "cy", "sy", "yy")),
        )
    )


def _time_of_day_angle() -> Column:
    day_micros = DAY // MICROSECOND
    return pmod(epoch_micros("event_timestamp"), lit(day_micros)) * (
        2 * math.pi / day_micros
    )
