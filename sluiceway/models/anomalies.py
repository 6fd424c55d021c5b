"""Anomaly scoring of staged readings against each sensor's history, before they are loaded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, when, zeroifnull

from sluiceway.audit.keys import get_latest_versions
from sluiceway.dataset import LOGICAL_DATE
from sluiceway.models.daily_cycle import expected_value, fit_daily_cycle
from sluiceway.operators.skew import lookup_join
from sluiceway.operators.windows import SlicedWindow, lead_row, lag_row
from sluiceway.scratch import materialize
from sluiceway.sensors.faults import with_value_runs
from sluiceway.telemetry import KEY, SENSOR_KEY

# Thresholds for a score of 1, in standard deviations of noise or consecutive identical values.
SPIKE_SIGMAS = 6.0
DRIFT_SIGMAS = 4.0
STUCK_READINGS = 6

# Minimum noise relative to a sensor's level. Avoids dividing by zero when its history is constant.
_NOISE_FLOOR = 1e-6


def score_staged_readings(staged: DataFrame, core: DataFrame) -> DataFrame:
    """Compute anomaly scores for the latest staged version of each reading, skipping null values.

    The residual is a reading's deviation from the daily cycle fitted on core. The local offset is
    the median residual of the reading and its two neighbours, which is robust to a single spike.
    A large offset indicates drift, a large deviation from the offset a spike, and a long run of
    identical values a stuck sensor. Scores of 1 or more are flagged. Sensors with no history are
    only scored for stuck values.
    """
    latest = get_latest_versions(staged).filter(col("metric_value").isNotNull())
    readings = materialize(
        latest.select(*KEY, LOGICAL_DATE, "metric_value"), "staged-readings"
    )
    window = SlicedWindow.fit(readings, SENSOR_KEY, "event_timestamp")

    noise = greatest("noise", _NOISE_FLOOR * (1 + F.abs("level")))
    residuals = (
        lookup_join(readings, fit_daily_cycle(core), SENSOR_KEY, hot=window.hot)
        .withColumn("expected_value", expected_value())
        .withColumn("residual", expr("double(metric_value) - expected_value") / noise)
        .select(*readings.columns, "expected_value", "residual")
    )
    with_neighbours = with_value_runs(
        residuals, window, before=lag_row("residual"), after=lead_row("residual")
    )
    residual = col("residual")
    neighbours = (zeroifnull(col(f"{side}.residual")) for side in ("before", "after"))
    offset = when(residual.isNotNull(), _median_of_three(residual, *neighbours))
    scores = {
        "spike_score": F.abs(residual - offset) / SPIKE_SIGMAS,
        "drift_score": F.abs(offset) / DRIFT_SIGMAS,
        "stuck_score": (col("run_length") - 1) / (STUCK_READINGS - 1),
    }
    finding = (
        when(col("stuck_score") >= 1, "stuck")
        .when(col("spike_score") >= 1, "spike")
        .when(col("drift_score") >= 1, "drift")
        .when(col("expected_value").isNull(), "no_history")
        .otherwise("normal")
    )
    return with_neighbours.withColumns(scores).select(
        *readings.columns,
        "expected_value",
        *scores,
        greatest(*scores).alias("anomaly_score"),
        finding.alias("finding"),
    )


def _median_of_three(a: Column, b: Column, c: Column) -> Column:
    return greatest(least(a, b), least(greatest(a, b), c))
