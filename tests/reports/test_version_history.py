from sluiceway.audit.keys import build_version_history
from sluiceway.operators.schema import select_valid_rows
from sluiceway.telemetry import TELEMETRY
from tests.support.feeds import generate_staged_rows, march
from tests.support.frames import count_row_occurrences
from tests.support.stages import collect_stage_metrics


def test_version_history_does_not_shuffle_single_version_readings(spark, no_broadcast):
    core = select_valid_rows(
        generate_staged_rows(spark, {march(1): range(5000)}), TELEMETRY
    )
    staged = generate_staged_rows(
        spark, {march(2): range(4990, 9000), march(3): range(8995, 12_000)}
    )
    history = build_version_history(staged, core)
    assert (
        sum(
            stage.shuffled_rows
            for stage in collect_stage_metrics(spark, history.collect)
        )
        < 500
    )
    assert count_row_occurrences(
        history, "version_no", "metric_value", "previous_metric"
    ) == {
        (1, 1, None): 10,
        (2, 2, 1): 10,
        (1, 2, None): 5,
        (2, 3, 2): 5,
    }
