import pytest

from sluiceway.curated import refresh
from sluiceway.plans.loader import load_staged
from sluiceway.warehouse import Warehouse
from tests.support.feeds import NOW, march, make_device_master, staged_rows
from tests.support.frames import count_row_occurrences

FLATTENED_STAR_SQL = """
SELECT device_id, event_timestamp, event_type, metric_value, device_name, status,
    strftime(event_date, '%Y%m%d')::INT AS date_key, isodow(event_date)::INT AS iso_weekday
FROM telemetry_core LEFT JOIN device_master USING (device_id)
"""


def test_refresh_handles_changed_event_date_after_crash(spark, tmp_path, monkeypatch):
    loads = {
        march(2): [
            "S01,2024-03-01,2024-03-01,TEMP,1",
            "S01,2024-03-02,2024-03-02,TEMP,2",
        ],
        march(3): ["S01,2024-03-02,2024-03-03,TEMP,3"],
    }
    inputs = {
        "staging": staged_rows(spark, loads),
        "master": make_device_master(spark, "S01"),
    }
    warehouse = Warehouse(spark, str(tmp_path), **inputs)
    load_staged([march(2)], warehouse, NOW)
    mart = refresh.build_mart(warehouse)
    unaffected_files = set(tmp_path.rglob("event_date=2024-03-01/*.parquet"))

    def simulate_crash(_warehouse):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "open_mart", simulate_crash)
        refresh.load_and_refresh(march(3), warehouse, NOW)
    assert refresh.load_and_refresh(march(3), warehouse, NOW) == [march(2), march(3)]
    assert set(count_row_occurrences(mart.read(), "event_date", "metric_sum")) == {
        (march(1), 1),
        (march(3), 3),
    }
    assert (
        set(tmp_path.rglob("event_date=2024-03-01/*.parquet"))
        == unaffected_files
        != set()
    )
