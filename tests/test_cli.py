import json

import pytest

from sluiceway import cli
from tests.support.feeds import HEADER, write_feed_file, make_valid_lines, march
from tests.support.frames import count_row_occurrences, create_df

DAY = march(10)


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_cli(*args):
        exit_code = cli.main(
            [*map(str, args), "--warehouse", str(tmp_path / "warehouse")]
        )
        return exit_code, *map(json.loads, capsys.readouterr().out.splitlines())

    return run_cli


@pytest.fixture
def extracts(spark, tmp_path):
    path = str(tmp_path / "extracts")
    create_df(spark, [(1, "S01")], "change_id bigint, device_id string").write.parquet(
        path
    )
    return path


def test_stage_validate_and_upsert_run_as_separate_tasks(run, tmp_path, extracts):
    feed_path = write_feed_file(
        tmp_path / "in", DAY, [*make_valid_lines(DAY, 9), ",,,,"]
    )
    assert run("init") == (cli.SUCCEEDED,)
    assert run("sync-master", extracts) == (cli.SUCCEEDED, {"inserted": 1})
    assert run("stage", DAY, feed_path)[1]["rows"] == 10
    assert run("validate", DAY)[0] == cli.REFUSED
    assert run("validate", DAY, "--max-null-ratio", 0.1)[0] == cli.SUCCEEDED
    expected_metrics = {
        "survivor_rows": 9,
        "violations": {},
        "core_before": 0,
        "core_after": 9,
    }
    assert run("upsert", DAY) == (cli.SUCCEEDED, expected_metrics)


def test_exit_code_distinguishes_rejected_data_from_missing_file(
    run, tmp_path, extracts
):
    landing_dir = tmp_path / "in"
    write_feed_file(landing_dir, DAY, make_valid_lines(DAY, 3) * 2)
    assert run("load", march(11), landing_dir) == (cli.FAILED,)
    assert run("catch-up", landing_dir)[1]["validation"]["orphan_rows"] == 6
    run("sync-master", extracts)
    assert run("replay-rejects") == (cli.SUCCEEDED, {"inserted": 3})

    exit_code, *loads = run("backfill", DAY, march(11), landing_dir)
    assert exit_code == cli.REFUSED
    assert [load["status"] for load in loads] == ["upsert_failed", "missing_file"]
    exit_code, load = run(
        "backfill-staged", DAY, DAY, "--tolerant", "--resume", "march"
    )
    assert (exit_code, load["status"]) == (cli.SUCCEEDED, "loaded")


def test_loads_populate_promoted_columns_and_can_be_rolled_back(
    spark, run, tmp_path, extracts
):
    def run_load(day, values, *options):
        write_feed_file(
            tmp_path / "in",
            day,
            make_valid_lines(DAY, 2, values),
            f"{HEADER},firmware,battery_pct",
        )
        assert run("load", day, tmp_path / "in", *options)[0] == cli.SUCCEEDED

    run("init", "--undo-log")
    run("sync-master", extracts)
    run_load(DAY, "1,v1,80")
    assert run("promote", "firmware string, battery_pct int") == (cli.SUCCEEDED,)

    # A different prefix reopens the tables from their files, simulating a new session.
    run_load(march(11), "2,v2,low", "--prefix", "later_")
    assert count_row_occurrences(
        spark.table("later_core.telemetry"), "firmware", "battery_pct"
    ) == {("v2", None): 2}
    assert run("withdraw", march(11), "--prefix", "later_") == (
        cli.SUCCEEDED,
        {"restored": 2},
    )
    assert count_row_occurrences(
        spark.table("later_core.telemetry"), "firmware", "battery_pct"
    ) == {("v1", 80): 2}


def test_query_command_writes_result(spark, tmp_path, small_dir):
    output_path = str(tmp_path / "result")
    assert (
        cli.main(["query", "freshness_check", small_dir, "--output", output_path])
        == cli.SUCCEEDED
    )
    assert "is_fresh" in spark.read.parquet(output_path).columns
    assert cli.main(["query", "no_such_query", small_dir]) == cli.FAILED
