"""Finish time prediction for each feed's daily load."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from sluiceway.dataset import LOGICAL_DATE
from sluiceway.functions.clock import MICROSECOND, MINUTE, after_midnight, elapsed
from sluiceway.operators.skew import lookup_join
from sluiceway.scratch import materialize
from sluiceway.telemetry import RUN_DEADLINE, RUN_START


def compute_run_durations(task_runs: DataFrame) -> DataFrame:
    """Return minutes from scheduled start to first successful upsert, per feed and logical date."""
    upsert_succeeded = (col("step") == "upsert") & (col("state") == "success")
    finish = F.min(when(upsert_succeeded, col("finished_at")))
    minutes = elapsed(after_midnight(LOGICAL_DATE, RUN_START), finish) / (
        MINUTE // MICROSECOND
    )
    return task_runs.groupBy("feed_name", LOGICAL_DATE).agg(
        minutes.alias("actual_minutes")
    )


def predict_run_durations(
    history: DataFrame,
    runs: DataFrame,
    max_duration: timedelta = RUN_DEADLINE - RUN_START,
) -> DataFrame:
    """Add ``predicted_minutes`` and ``at_risk`` to ``runs``, using only their feed and date.

    The prediction is the feed's baseline duration multiplied by a weekday factor shared across
    feeds. Both are medians, so they are robust to retries and outages. Feeds with no history fall
    back to the median baseline of all feeds.
    """
    weekday = F.weekday(LOGICAL_DATE)
    completed_runs = history.dropna(subset="actual_minutes").withColumn(
        "weekday", weekday
    )
    feed_medians = completed_runs.groupBy("feed_name").agg(
        _median("actual_minutes").alias("rough")
    )
    factors = (
        completed_runs.join(feed_medians, "feed_name")
        .groupBy("weekday")
        .agg(_median(try_divide("actual_minutes", "rough")).alias("factor"))
        .filter(col("factor") > 0)
    )
    factors = materialize(factors, "weekday-factors")
    factor = coalesce("factor", lit(1.0))
    feed_baselines = (
        lookup_join(completed_runs, factors, ["weekday"])
        .groupBy("feed_name")
        .agg(_median(col("actual_minutes") / factor).alias("typical"))
    )
    fallback = feed_baselines.agg(_median("typical")).scalar()
    return (
        lookup_join(runs.withColumn("weekday", weekday), factors, ["weekday"])
        .join(feed_baselines, "feed_name", "left")
        .withColumn(
            "predicted_minutes", coalesce("typical", fallback, lit(0.0)) * factor
        )
        .withColumn("at_risk", col("predicted_minutes") > max_duration / MINUTE)
        .select(*runs.columns, "predicted_minutes", "at_risk")
    )


def backtest(task_runs: DataFrame, held_out_days: int = 7) -> DataFrame:
    """Fit on earlier runs and return predicted and actual durations for the held-out final days."""
    runs = materialize(compute_run_durations(task_runs), "runs")
    age = datediff(runs.agg(F.max(LOGICAL_DATE)).scalar(), LOGICAL_DATE)
    return predict_run_durations(
        runs.filter(age >= held_out_days), runs.filter(age < held_out_days)
    )


def _median(column: Column | str) -> Column:
    return percentile_approx(column, 0.5)
