"""Tests for model accuracy on held-out data."""

import math
from datetime import datetime
from decimal import Decimal
from random import Random

import numpy as np
import pytest

from sluiceway.functions.clock import HOUR
from sluiceway.models import queries
from sluiceway.models.anomalies import score_staged_readings
from sluiceway.models.event_types import predict_event_types
from sluiceway.models.finish_times import predict_run_durations, compute_run_durations
from sluiceway.sources.snapshot import Snapshot
from sluiceway.sql_fragments import registered, typed
from tests.support.feeds import march, staged_rows
from tests.support.frames import create_df

READINGS_SCHEMA = (
    "device_id string, event_timestamp timestamp_ntz, event_type string, "
    "metric_value decimal(38,18)"
)

# Reference SQL for each model's deterministic output: its rows and non-prediction columns.
DETERMINISTIC_PARTS_SQL = {
    "metric_imputation": """
        WITH readings AS (
            SELECT *, second(event_timestamp) % 10 = 0 OR metric_value IS NULL AS wanted
            FROM telemetry_core WHERE event_type <> '')
        SELECT device_id, event_timestamp, event_type, metric_value,
            quantile_disc(metric_value, 0.5) FILTER (NOT wanted) OVER sensor AS baseline_value
        FROM readings WINDOW sensor AS (PARTITION BY device_id, event_type)
        QUALIFY wanted AND count(*) FILTER (NOT wanted) OVER sensor >= 10""",
    "event_type_recovery": """
        SELECT device_id, event_timestamp, event_type, metric_value,
            nullif(upper(trim(event_type)), '') AS label
        FROM telemetry_core
        WHERE metric_value IS NOT NULL AND (label IS NULL OR second(event_timestamp) % 10 = 0)""",
    "device_quality_clusters": f"""
        WITH {typed(registered("telemetry_raw"))}
        SELECT device_id, avg(critical::INT) AS critical_share,
            avg((coalesce(metric_value, '') = '')::INT) AS blank_metric_share,
            avg(coalesce(day < logical_date, false)::INT) AS late_share
        FROM typed GROUP BY device_id""",
    "load_finish_forecast": """
        SELECT feed_name, logical_date,
            (epoch_us(min(finished_at) FILTER (step = 'upsert' AND state = 'success'))
                - epoch_us(logical_date + INTERVAL 28 HOUR)) / 60e6 AS actual_minutes
        FROM task_runs WHERE logical_date + 7 > (SELECT max(logical_date) FROM task_runs)
        GROUP BY feed_name, logical_date""",
}


def as_pandas(df):
    return df.toArrow().to_pandas()


def test_imputation_outperforms_sensor_median_baseline(spark, medium_dir):
    held_out = as_pandas(queries.metric_imputation(spark, medium_dir)).dropna()
    large_groups = (
        group for _, group in held_out.groupby("event_type") if len(group) >= 200
    )
    for group in (held_out, *large_groups):
        actual = group.metric_value.astype(float)
        baseline = group.baseline_value.astype(float)
        median_abs_error = (group.predicted_value - actual).abs().median()
        assert median_abs_error <= 0.8 * (baseline - actual).abs().median()


def test_event_types_are_recovered(spark, medium_dir):
    predictions = as_pandas(queries.event_type_recovery(spark, medium_dir))
    held_out = predictions.dropna(subset="label")
    assert len(held_out) < len(predictions)
    assert predictions.predicted_type.notna().all()
    assert (held_out.predicted_type == held_out.label).mean() >= 0.9


@pytest.mark.usefixtures("no_broadcast")
def test_unseen_devices_and_values_fall_back_to_coarser_groups(spark):
    def make_reading(device, second, event_type, value):
        return device, datetime(2024, 3, 1, 0, 0, second), event_type, Decimal(value)

    train_rows = [
        make_reading("A", 1, " temp", 20),
        make_reading("A", 2, "TEMP", 20),
        make_reading("B", 3, "V", 230),
    ]
    test_rows = [
        make_reading("B", 10, "TEMP", 20),
        make_reading("C", 1, "", 230),
        make_reading("D", 1, "", -1e9),
    ]
    predictions = predict_event_types(
        create_df(spark, train_rows + test_rows, READINGS_SCHEMA)
    )
    predicted_types = dict(predictions.select("device_id", "predicted_type").collect())
    assert predicted_types == {"B": "V", "C": "V", "D": "TEMP"}


def test_finish_time_forecast_outperforms_global_median_baseline(spark, medium_dir):
    forecast = as_pandas(queries.load_finish_forecast(spark, medium_dir))
    runs = as_pandas(compute_run_durations(Snapshot(spark, medium_dir).task_runs))
    baseline = runs[
        runs.logical_date < forecast.logical_date.min()
    ].actual_minutes.median()
    median_abs_error = (
        (forecast.predicted_minutes - forecast.actual_minutes).abs().median()
    )
    assert forecast.logical_date.nunique() == 7
    assert (forecast.at_risk == (forecast.predicted_minutes > 120)).all()
    assert (
        median_abs_error <= 0.75 * (baseline - forecast.actual_minutes).abs().median()
    )


def test_feed_without_history_gets_fallback_forecast(spark):
    schema = "feed_name string, logical_date date, actual_minutes double"
    history = create_df(
        spark, [("old", march(1), 130.0), ("old", march(2), None)], schema
    )
    runs = create_df(spark, [("new", march(10), None)], schema)
    assert predict_run_durations(history, runs).first()[-2:] == (130.0, True)
    assert predict_run_durations(history.where("false"), runs).first()[-2:] == (
        0.0,
        False,
    )


def test_injected_anomalies_are_classified_by_type(spark):
    rng, start = Random(3), datetime(2024, 3, 1)

    def sample_normal_value(hour):
        return 20 + 5 * math.sin(hour * math.pi / 12) + rng.gauss(0, 0.1)

    history = [
        ("A", start + h * HOUR, "T", Decimal(f"{sample_normal_value(h):.3f}"))
        for h in range(200)
    ]
    # Inject synthetic faults (spike, drift, stuck value) into otherwise normal readings.
    values = {hour: sample_normal_value(hour) for hour in range(200, 300)}
    values[210] += 4
    values |= {hour: values[hour] + 2 for hour in range(230, 240)}
    values |= dict.fromkeys(range(260, 270), 20)
    lines = [f"A,{start + h * HOUR},2024-03-10,T,{v:.3f}" for h, v in values.items()]
    staged = staged_rows(
        spark, {march(10): [*lines, "new,2024-03-01,2024-03-01,T,1", ",,,,"]}
    )

    scored = score_staged_readings(
        staged, create_df(spark, history, READINGS_SCHEMA)
    ).collect()
    findings = {(row.event_timestamp - start) // HOUR: row.finding for row in scored}
    assert findings[0] == "no_history"
    assert findings[210] == "spike"
    assert {findings[hour] for hour in range(230, 240)} == {"drift"}
    assert {findings[hour] for hour in range(260, 270)} == {"stuck"}
    assert {findings[hour] for hour in (*range(211, 230), *range(271, 300))} == {
        "normal"
    }
