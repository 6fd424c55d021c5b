"""Reports on scheduler run history: missed deadlines and slow or failing steps."""

from datetime import datetime, timedelta
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    struct,
    when,
)

from sluiceway.dataset import LOGICAL_DATE
from sluiceway.functions.clock import (
    SECOND,
    after_midnight,
    elapsed,
    timestamp_ntz_literal,
)
from sluiceway.operators.merge import dedup_latest
from sluiceway.operators.quantiles import MEDIAN, group_quantiles
from sluiceway.telemetry import RUN_DEADLINE

# A run's steps in execution order, the steps subject to the deadline, and the per-attempt timeout.
STEPS = ("extract", "validate", "upsert")
STEPS_WITH_DEADLINE = ("validate", "upsert")
ATTEMPT_TIMEOUT = timedelta(minutes=45)


def find_missed_deadlines(
    runs: DataFrame, as_of: datetime, deadline: timedelta = RUN_DEADLINE
) -> DataFrame:
    """Find the steps that did not complete within ``deadline`` of the start of their logical date.

    If a step never succeeded or never started, its delay is measured up to ``as_of``.
    ``blocking_step`` is the first step of the run that missed the deadline.
    """
    now = timestamp_ntz_literal(as_of)
    due_at = col("deadline")
    succeeded = (col("state") == "success") & (col("finished_at") <= now)
    finish_times = runs.groupBy("feed_name", LOGICAL_DATE).agg(
        *(
            F.min(when(succeeded & (col("step") == step), col("finished_at"))).alias(
                step
            )
            for step in STEPS
        )
    )
    overdue_steps = (
        when(col(step).isNull() | (col(step) > due_at), step) for step in STEPS
    )
    id_columns = ["feed_name", LOGICAL_DATE, "deadline", "blocking_step"]
    steps = (
        finish_times.withColumn("deadline", after_midnight(LOGICAL_DATE, deadline))
        .withColumn("blocking_step", coalesce(*overdue_steps))
        .unpivot(id_columns, list(STEPS_WITH_DEADLINE), "step", "finished_at")
    )
    ended_at = coalesce("finished_at", now)
    return steps.filter(ended_at > due_at).select(
        "feed_name",
        LOGICAL_DATE,
        "step",
        "deadline",
        "finished_at",
        elapsed(due_at, ended_at, SECOND).alias("late_seconds"),
        "blocking_step",
    )


def find_final_failures(runs: DataFrame, logs: DataFrame) -> DataFrame:
    """Find the steps whose latest attempt failed, with that attempt's last logged error.

    A failure that was followed by a retry does not raise an alert.
    """
    step_keys = ["feed_name", LOGICAL_DATE, "step"]
    latest_attempts = dedup_latest(
        runs, step_keys, ["try_number", "attempt_id"], "tries"
    )
    errors = (
        logs.filter((col("severity") == "ERROR") & col("message").isNotNull())
        .groupBy("attempt_id")
        .agg(F.max(struct("logged_at", "message"))["message"].alias("last_error"))
    )
    return (
        latest_attempts.filter(col("state") == "failed")
        .join(errors, "attempt_id", "left")
        .select(
            *step_keys,
            "attempt_id",
            "tries",
            col("finished_at").alias("failed_at"),
            "last_error"
        )
    )


def compute_step_statistics(
    runs: DataFrame, timeout: timedelta = ATTEMPT_TIMEOUT
) -> DataFrame:
    """Compute failure, timeout and retry counts and duration quantiles per feed and step.

    The quantiles are exact and cover successful attempts only.
    """
    step_keys = ["feed_name", "step"]
    has_valid_times = col("finished_at") >= col("started_at")
    duration = when(has_valid_times, elapsed("started_at", "finished_at", SECOND))
    attempts = runs.withColumn("seconds", duration)
    is_failed = col("state") == "failed"
    is_retry = col("try_number") > 1
    counts = attempts.groupBy(*step_keys).agg(
        count("*").alias("tries"),
        count_if(is_failed).alias("failed_tries"),
        count_if(is_failed & (col("seconds") >= timeout // SECOND)).alias("timeouts"),
        count_if(col("finished_at").isNull()).alias("unfinished_tries"),
        count_distinct(when(is_retry, col(LOGICAL_DATE))).alias("retried_dates"),
    )
    quantiles = {"median_seconds": MEDIAN, "p95_seconds": Fraction(95, 100)}
    successes = attempts.filter(col("state") == "success")
    durations = group_quantiles(successes, step_keys, "seconds", quantiles)
    return counts.join(durations.drop("value_count"), step_keys, "left")
