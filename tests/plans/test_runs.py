from sluiceway.plans.runs import load_as_runs, count_rows_per_run, trace_readings
from sluiceway.sources.landing import LandingFolder
from sluiceway.telemetry import KEY
from sluiceway.warehouse import Sandbox
from tests.support.feeds import (
    HEADER,
    NOW,
    write_feed_file,
    make_valid_lines,
    march,
    make_device_master,
)
from tests.support.frames import count_row_occurrences

DAY = march(1)


def test_files_for_same_date_are_validated_and_counted_separately(spark, tmp_path):
    duplicate_without_date = f"S01,{DAY} 08:00:00,,TEMP,1"
    write_feed_file(tmp_path / "a", DAY, [duplicate_without_date, "S99,,,,"])
    second_file = write_feed_file(tmp_path / "b", DAY, make_valid_lines(DAY, 3))
    third_file = write_feed_file(
        tmp_path / "c", DAY, make_valid_lines(DAY, 1, "2,theirs"), f"{HEADER},load_id"
    )
    warehouse = Sandbox(spark, master=make_device_master(spark, "S01"))
    load_ids = list(
        load_as_runs(LandingFolder(spark, str(tmp_path)).deliveries(), warehouse, NOW)
    )

    count_columns = "staged_rows", "rejected_rows", "written_rows", "core_rows"
    assert count_row_occurrences(
        count_rows_per_run(warehouse), "load_id", "outcome", *count_columns
    ) == {
        (load_ids[0], "gate_failed", 2, 2, 0, 0): 1,
        (load_ids[1], "loaded", 3, 0, 3, 2): 1,
        (load_ids[2], "loaded", 1, 0, 1, 1): 1,
    }
    lineage = trace_readings(warehouse.core.read().select(*KEY), warehouse)
    assert count_row_occurrences(lineage, "load_id", "source_file") == {
        (load_ids[1], f"file:{second_file}"): 2,
        (load_ids[2], f"file:{third_file}"): 1,
    }
    assert count_row_occurrences(warehouse.staging.read(), "load_id_2") == {
        None: 5,
        "theirs": 1,
    }
