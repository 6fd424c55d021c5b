"""Data quality tests on a ten-row load with one missing value in each critical column."""

from dataclasses import replace

import pytest

from sluiceway.operators import quality
from sluiceway.telemetry import KEY, TELEMETRY
from tests.support.feeds import NOW, march, make_device_master, staged_rows

LINES = [
    "S01,2024-03-10 08:00:00,2024-03-10,TEMP,10.5",
    "S02,2024-03-10 08:01:00,2024-03-10,TEMP,11.0",
    "S03,2024-03-10 08:02:00,2024-03-10,HUMIDITY,40.0",
    "S04,2024-03-10 08:03:00,2024-03-10,TEMP,12.5",
    ",2024-03-10 08:04:00,2024-03-10,TEMP,13.0",
    "S06,,2024-03-10,TEMP,14.0",
    "S07,2024-03-10 08:06:00,,TEMP,15.0",
    "S08,2024-03-10 08:07:00,2024-03-10,HUMIDITY,50.0",
    "S09,2024-03-10 08:08:00,2024-03-10,TEMP,16.0",
    "S10,2024-03-10 08:09:00,2024-03-10,VOLTAGE,230.0",
]


@pytest.mark.parametrize(
    ("registered", "limit", "orphans", "passed", "survivors"),
    [
        (10, 0.05, 0, False, 7),
        (10, 0.3, 0, True, 7),
        (4, 0.3, 5, True, 4),
        (0, 0.3, 9, True, 0),
    ],
)
def test_quality_gate_counts_only_nulls(
    spark, registered, limit, orphans, passed, survivors
):
    staged = staged_rows(spark, {march(10): LINES})
    master = make_device_master(spark, *(f"S{n:02d}" for n in range(1, registered + 1)))
    rejects = quality.reject_records(
        quality.flag_violations(staged, master, TELEMETRY), TELEMETRY, NOW
    )
    gate_result = quality.apply_quality_gate(
        quality.compute_quality_metrics(staged, rejects, TELEMETRY), limit
    )
    assert gate_result.first() == (march(10), 10, 3, orphans, 3 + orphans, 0.3, passed)
    assert quality.exclude_rejected(staged, rejects, KEY).count() == survivors


@pytest.mark.parametrize(
    "change",
    [
        {"key": (), "partition_by_day_of": None},
        {"critical": ("unknown",)},
        {"partition_by_day_of": "event_date"},
        {"max_null_ratio": 5},
    ],
)
def test_rejects_invalid_dataset_config(change):
    with pytest.raises(ValueError):
        replace(TELEMETRY, **change)
