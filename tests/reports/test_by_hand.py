"""Edge-case tests that compare reports with hand-computed results. All data is synthetic."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from sluiceway.audit.columns import suggest_types
from sluiceway.audit.devices import build_quality_scorecard, find_orphan_devices
from sluiceway.audit.files import audit_file_arrivals, audit_headers, audit_records
from sluiceway.audit.keys import (
    find_dependent_loads,
    get_pending_changes,
    repeated_keys,
    build_version_history,
)
from sluiceway.audit.lateness import profile_arrival_delays
from sluiceway.audit.loads import DryRun, find_unbacked_rows
from sluiceway.audit.rejects import (
    summarize_gate_failures,
    summarize_remediation_status,
    shadowed_rows,
    detect_reject_drift,
)
from sluiceway.curated.device_history import attach_status, build_validity_periods
from sluiceway.curated.freshness import check_mart_freshness, reading_counts
from sluiceway.curated.marts import daily_figures, get_last_known_values
from sluiceway.functions.clock import DAY, HOUR, MICROSECOND
from sluiceway.monitoring.completeness import (
    check_device_freshness,
    detect_volume_anomalies,
)
from sluiceway.monitoring.logs import parse_run_metrics
from sluiceway.monitoring.runs import (
    find_final_failures,
    find_missed_deadlines,
    compute_step_statistics,
)
from sluiceway.plans.source_rules import (
    Rule,
    quarantine_rule_violations,
    telemetry_rules,
)
from sluiceway.sensors.faults import find_gaps, find_outliers, find_stuck_runs
from sluiceway.sensors.limits import compute_clipped_limits
from sluiceway.sensors.trends import resample, compute_rolling_statistics
from sluiceway.telemetry import SOURCE_FIELDS
from sluiceway.warehouse import Sandbox
from tests.support.feeds import (
    NOW,
    make_valid_lines,
    march,
    make_device_master,
    staged_rows,
)
from tests.support.frames import count_row_occurrences, create_df

CORE_SCHEMA = (
    "device_id string, event_timestamp timestamp_ntz, event_date date, event_type string, "
    "metric_value decimal(38,18), logical_date date, updated_at timestamp_ntz"
)
EXTRACTS_SCHEMA = "change_id long, device_id string, device_name string, status string, updated_at timestamp_ntz"
FILES_SCHEMA = (
    "file_id long, file_path string, logical_date date, arrived_at timestamp_ntz, "
    "header_line string"
)
RECORDS_SCHEMA = "record_id long, file_id long, record_text string"
LOGS_SCHEMA = (
    "attempt_id long, logged_at timestamp_ntz, severity string, message string"
)
RUNS_SCHEMA = (
    "attempt_id long, feed_name string, logical_date date, step string, try_number int, "
    "state string, finished_at timestamp_ntz"
)


def rows(df, *columns):
    return sorted(count_row_occurrences(df, *columns).elements())


def at(minute):
    return datetime(2024, 3, 1, 8) + timedelta(minutes=minute)


def line(minute, value="1", device="S01", day="2024-03-01"):
    return f"{device},{at(minute)},{day},TEMP,{value}"


def make_reading(minute, load=1, value=1, device="S01", kind="TEMP", updated=NOW):
    return (
        device,
        at(minute),
        march(1),
        kind,
        value and Decimal(value),
        march(load),
        updated,
    )


def make_series_df(spark, **values_by_device):
    readings = (
        make_reading(minute, value=value, device=device)
        for device, values in values_by_device.items()
        for minute, value in enumerate(values)
    )
    return create_df(spark, readings, CORE_SCHEMA)


def rejected(spark, reason, lines):
    records = staged_rows(spark, {march(1): lines})
    return records.selectExpr(
        "*", f"'{reason}' AS reject_reason", "ingestion_ts AS rejected_at"
    )


@pytest.fixture(scope="module")
def master(spark):
    return make_device_master(spark, "S01")


def test_dry_run_reports_outcome_and_counts_per_load(spark, master):
    backlog = {
        march(1): [
            *make_valid_lines(march(1), 18),
            line(17, day=""),
            line(0, device="S99"),
        ],
        march(2): [*make_valid_lines(march(1), 18), ",,,,"],
        march(3): [line(0), line(0), line(1, "abc")],
        march(4): [line(0), line(30), line(31)],
    }
    dry_run = DryRun.of(staged_rows(spark, backlog), master)
    core = create_df(
        spark,
        [make_reading(1, load=4), make_reading(30, load=1), make_reading(40, load=2)],
        CORE_SCHEMA,
    )

    assert rows(dry_run.report(core)) == [
        (march(1), 20, 1, 0.05, 1, "loaded", 16),
        (march(2), 19, 1, 1 / 19, 0, "gate_failed", 1),
        (march(3), 3, 0, 0.0, 0, "upsert_failed", 0),
        (march(4), 3, 0, 0.0, 0, "loaded", 3),
    ]
    assert rows(dry_run.upsert_counts(core)) == [
        (march(1), 1, 18, 16, 1),
        (march(2), 1, 1, 0, 0),
        (march(3), 0, 0, 0, 0),
        (march(4), 0, 3, 1, 2),
    ]
    assert rows(dry_run.reconciliation()) == [
        (march(1), 20, 1, 1, 1, 0, 1, 16),
        (march(2), 19, 1, 0, 0, 18, 0, 0),
        (march(3), 3, 0, 0, 0, 3, 0, 0),
        (march(4), 3, 0, 0, 0, 0, 0, 3),
    ]
    fatal_violations = dry_run.violations().filter("would_abort")
    assert rows(
        fatal_violations, "logical_date", "malformed_metric_value", "repeated_keys"
    ) == [(march(3), 1, 1)]


def test_finds_core_rows_that_rerun_would_not_write(spark, master):
    restaged = {
        march(1): [*make_valid_lines(march(1), 19), line(19, day="")],
        march(2): [line(30, "abc")],
        march(3): [line(31), ",,,,"],
    }
    load_by_minute = {0: 1, 19: 1, 20: 1, 30: 2, 31: 3, 32: 9}
    core = create_df(
        spark,
        (make_reading(minute, load) for minute, load in load_by_minute.items()),
        CORE_SCHEMA,
    )
    unbacked = find_unbacked_rows(core, staged_rows(spark, restaged), master)
    causes = {19: "rejected", 20: "withdrawn", 30: "load_failed", 31: "load_failed"}
    assert rows(unbacked, "event_timestamp", "cause") == [
        (at(minute), cause) for minute, cause in causes.items()
    ]


def test_reject_is_resolved_only_by_core_row_written_since_rejection(spark, master):
    rejects = rejected(
        spark, "ANY", [line(0, day=""), line(1, day=""), line(2), ",,,,"]
    )
    core = create_df(
        spark,
        [make_reading(0), make_reading(1, updated=NOW - MICROSECOND)],
        CORE_SCHEMA,
    )
    assert rows(summarize_remediation_status(rejects, master, core)) == [
        (march(1), "ANY", 4, 1, 1, 1, 1)
    ]


def test_reject_drift_counts_each_duplicate_row(spark, master):
    orphan_line = line(0, device="S99")
    staged = staged_rows(spark, {march(1): [orphan_line] * 3 + [line(1)]})
    stored_rejects = rejected(spark, "ORPHAN_DEVICE", [orphan_line, line(1)])
    assert rows(detect_reject_drift(staged, master, stored_rejects)) == [
        (march(1), "ORPHAN_DEVICE", 2, 3, 1, 2)
    ]


def test_key_audits_report_duplicates_shadowed_rows_changes_and_versions(spark, master):
    iso_timestamp_line = line(0, "3").replace(" ", "T")
    loads = {
        march(2): [line(0, "2"), iso_timestamp_line, line(1), line(2), line(2, day="")]
    }
    staged = staged_rows(spark, loads)
    core = create_df(spark, [make_reading(0), make_reading(1)], CORE_SCHEMA)
    assert [row[-3:] for row in rows(repeated_keys(staged))] == [(2, 2, 2), (2, 1, 1)]
    assert rows(shadowed_rows(staged, master), "event_timestamp") == [str(at(2))]
    changes = rows(
        get_pending_changes(staged, master, core), "event_timestamp", "change_kind"
    )
    assert changes == [(at(0), "update"), (at(1), "unchanged"), (at(2), "insert")]
    history = build_version_history(staged, core).filter("minute(event_timestamp) = 0")
    versions = rows(
        history, "version_no", "metric_value", "previous_metric", "is_latest"
    )
    assert versions == [(1, 1, None, False), (2, 3, 1, True)]


def test_type_is_suggested_at_exact_match_threshold(spark):
    values = [(march(1), "7", "7")] * 18 + [(march(1), "7", ""), (march(2), "x", "x")]
    staged = create_df(
        spark, values, "logical_date date, enough string, too_few string"
    )
    suggestions = suggest_types(staged, ["enough", "too_few"])
    assert rows(suggestions) == [
        ("enough", march(1), 20, 2, "int", 1),
        ("too_few", march(1), 19, 2, "string", 0),
    ]


def test_step_finishing_exactly_at_deadline_is_on_time(spark):
    deadline = datetime(2024, 3, 2, 6)
    attempts = [
        (1, "sharp", march(1), "extract", 1, "success", deadline),
        (2, "sharp", march(1), "validate", 1, "success", deadline),
        (3, "sharp", march(1), "upsert", 1, "success", deadline + MICROSECOND),
        (4, "stuck", march(1), "extract", 1, "failed", deadline - HOUR),
    ]
    assert rows(
        find_missed_deadlines(create_df(spark, attempts, RUNS_SCHEMA), deadline + HOUR)
    ) == [
        ("sharp", march(1), "upsert", deadline, deadline + MICROSECOND, 0, "upsert"),
        ("stuck", march(1), "upsert", deadline, None, 3600, "extract"),
        ("stuck", march(1), "validate", deadline, None, 3600, "extract"),
    ]


def test_alerts_only_when_final_attempt_failed(spark):
    states = [
        ("a", 1, "failed"),
        ("a", 2, "running"),
        ("b", 1, "failed"),
        ("b", 2, "failed"),
    ]
    attempts = [
        (n, feed, march(1), "upsert", *rest, NOW)
        for n, (feed, *rest) in enumerate(states)
    ]
    log_rows = [
        (3, at(0), "ERROR", "first"),
        (3, at(1), "ERROR", "last"),
        (3, at(2), "INFO", "bye"),
    ]
    logs = create_df(spark, log_rows, LOGS_SCHEMA)
    alerts = find_final_failures(create_df(spark, attempts, RUNS_SCHEMA), logs)
    assert rows(alerts) == [("b", march(1), "upsert", 3, 2, NOW, "last")]


def test_device_freshness_includes_24_hour_boundary_and_excludes_future_readings(spark):
    readings = [
        make_reading(0, device="edge"),
        make_reading(-1, device="old"),
        make_reading(1441, device="old"),
    ]
    devices = make_device_master(spark, "edge", "old", "silent")
    assert rows(
        check_device_freshness(
            create_df(spark, readings, CORE_SCHEMA), devices, at(0) + DAY
        )
    ) == [
        ("edge", "inactive", at(0), 86_400, True, 0),
        ("old", "inactive", at(-1), 86_460, False, 1),
        ("silent", "inactive", None, None, False, 0),
    ]


def test_mart_freshness_reports_status_per_date_and_event_type(spark):
    later = NOW + timedelta(seconds=90.5)
    published = [make_reading(0, kind="A"), make_reading(0, kind="B")]
    new_readings = [make_reading(1, kind=kind, updated=later) for kind in "BC"]
    core = create_df(
        spark,
        [*published, *new_readings, make_reading(0, device="S02", kind="B")],
        CORE_SCHEMA,
    )
    assert rows(
        check_mart_freshness(
            reading_counts(create_df(spark, published, CORE_SCHEMA)), core, march(2)
        )
    ) == [
        (march(1), "A", 1, 1, 0, 0, 0, "current"),
        (march(1), "B", 3, 1, 1, 1, 90, "behind"),
        (march(1), "C", 1, 0, 1, 0, None, "unpublished"),
        *((march(2), kind, 0, 0, 0, 0, None, "no_data") for kind in "ABC"),
    ]


def test_violations_are_quarantined_per_rule_and_replaced_on_rerun(spark):
    lines = [
        f"a,{NOW},,REL_HUMIDITY,100",
        f"b,{NOW}.000001,,REL_HUMIDITY,100.01",
        "c,soon,,,-1",
    ]
    staged = staged_rows(spark, {march(1): lines}).selectExpr(
        "*", "'1.2.3' AS firmware"
    )
    warehouse = Sandbox(spark, staging=staged)

    def apply_rules(rules):
        quarantine_table = quarantine_rule_violations([march(1)], warehouse, rules)
        return rows(quarantine_table.read(), "device_id", "rule_name")

    expected = [("b", "humidity_range"), ("b", "not_in_future"), ("c", "known_type")]
    assert apply_rules(telemetry_rules()) == expected
    assert apply_rules({"recent": Rule("firmware >= '2'", "device_id = 'a'")}) == [
        ("a", "recent")
    ]


def test_clipping_detects_differences_beyond_double_precision(spark):
    large_values = [10**17] * 20 + [10**17 + 5]
    core = make_series_df(
        spark,
        huge=large_values,
        hidden=[*large_values, 0],
        limit=[0] * 17 + [-3, 3],
        single=[1],
    )
    limits = rows(
        compute_clipped_limits(core),
        "device_id",
        "kept_readings",
        "rounds",
        "stddev_value",
    )
    assert limits == [
        ("hidden", 20, 2, 0),
        ("huge", 20, 1, 0),
        ("limit", 19, 0, pytest.approx(1)),
    ]


def test_stuck_run_requires_six_consecutive_equal_values(spark):
    runs = find_stuck_runs(make_series_df(spark, a=[1] * 5 + [2] * 6 + [1]))
    assert rows(runs) == [("a", "TEMP", at(5), at(10), 2, 6)]


def test_gap_must_exceed_three_times_typical_interval(spark):
    core = create_df(
        spark, (make_reading(60 * hour) for hour in (0, 1, 2, 3, 6, 10)), CORE_SCHEMA
    )
    assert rows(find_gaps(core)) == [("S01", "TEMP", at(360), at(600), 14_400, 3_600)]


def test_outlier_must_exceed_six_median_absolute_deviations(spark):
    values = [9, 9, 9, 10, 10, 10, 11, 11, 11, 4, 17]
    outliers = find_outliers(make_series_df(spark, a=values, too_few=values[2:]))
    assert rows(outliers) == [("a", at(10), "TEMP", 17, 10, 1, 7)]


def test_resample_forward_fills_for_less_than_six_hours(spark):
    core = create_df(
        spark,
        [make_reading(0), make_reading(30, value=None), make_reading(421, value=2)],
        CORE_SCHEMA,
    )
    expected = [
        (at(60 * hour), 1 if hour < 6 else 2) for hour in (*range(6), *range(8, 14))
    ]
    assert rows(resample(core), "grid_time", "metric_value") == expected


def test_rolling_window_excludes_readings_exactly_24_hours_old(spark):
    values = {0: 9, 1: 1, 1440: 3, 2880: None}
    core = create_df(
        spark,
        (make_reading(minute, value=value) for minute, value in values.items()),
        CORE_SCHEMA,
    )
    window_stats = [row[-4:] for row in rows(compute_rolling_statistics(core))]
    assert window_stats == [
        (1, 9, 9, 9),
        (2, 1, 9, 5),
        (2, 1, 3, 2),
        (0, None, None, None),
    ]


def test_marts_skip_null_and_future_values(spark):
    core = make_series_df(spark, a=[4, 1, 7, None])
    devices = create_df(
        spark, [], "device_id string, device_name string, status string"
    )
    (daily_row,) = rows(daily_figures(core, devices))
    assert daily_row == (march(1), "a", "TEMP", None, None, 4, 1, 1, 7, 4, 7)
    assert rows(get_last_known_values(core, devices, at(1))) == [
        ("a", "TEMP", None, at(1), 1, at(0), 4)
    ]


def test_last_change_per_timestamp_is_effective_from_that_timestamp(spark):
    states = [
        ("lost", at(1)),
        ("on", at(1)),
        ("on", at(2)),
        (None, at(3)),
        ("undated", None),
    ]
    extracts = create_df(
        spark,
        ((n, "a", "x", *state) for n, state in enumerate(states)),
        EXTRACTS_SCHEMA,
    )
    assert rows(build_validity_periods(extracts)) == [
        ("a", 1, "x", "on", at(1), at(3), False),
        ("a", 2, "x", None, at(3), None, True),
    ]
    statuses = [
        row[-3:]
        for row in rows(attach_status(make_series_df(spark, a=[0] * 4), extracts))
    ]
    assert statuses == [
        (None, None, None),
        (1, "on", at(1)),
        (2, "on", at(2)),
        (3, None, at(3)),
    ]


def test_volume_at_exactly_50_or_150_percent_of_baseline_is_normal(spark):
    row_counts = {1: 4, 2: 6, 3: 2, 5: 7, 6: 1}
    staged = staged_rows(
        spark,
        {march(day): make_valid_lines(march(1), n) for day, n in row_counts.items()},
    )
    assert [row[1:] for row in rows(detect_volume_anomalies(staged))] == [
        (4, 1, 0, None, "no_baseline"),
        (6, 1, 0, 4, "normal"),
        (2, 1, 0, 4, "normal"),
        (0, 0, 1, 4, "missing"),
        (7, 1, 0, 4, "high"),
        (1, 1, 0, 4, "low"),
    ]


def test_failure_after_exactly_45_minutes_counts_as_timeout(spark):
    outcomes = [("failed", at(45)), ("failed", at(45) - MICROSECOND), ("running", None)]
    outcomes += [("success", at(minutes)) for minutes in (1, 2, -1)]
    runs = create_df(
        spark,
        (
            (n, "a", march(1), "upsert", n, *outcome)
            for n, outcome in enumerate(outcomes)
        ),
        RUNS_SCHEMA,
    )
    runs = runs.selectExpr("*", f"TIMESTAMP_NTZ '{at(0)}' AS started_at")
    assert rows(compute_step_statistics(runs)) == [
        ("a", "upsert", 6, 2, 1, 1, 1, 60, 120)
    ]


def test_metric_is_parsed_from_last_complete_log_line(spark):
    prefix = "dq_rejections logical_date=2024-03-01 rejected_rows="
    log_rows = (
        (1, at(n), "INFO", prefix + value) for n, value in enumerate(["3", "4", ""])
    )
    logs = create_df(spark, log_rows, LOGS_SCHEMA)
    runs = create_df(
        spark, [(1, "a", march(1), "validate", 1, "success", NOW)], RUNS_SCHEMA
    )
    assert rows(parse_run_metrics(logs, runs)) == [
        ("a", march(1), None, None, None, 4, None, None)
    ]


def test_gate_failure_is_attributed_to_group_when_remaining_rows_are_at_threshold(
    spark,
):
    lines = [*make_valid_lines(march(1), 19), line(19, day=""), ",,,OLD,"]
    staged = staged_rows(spark, {march(1): lines, march(2): lines[:-1]})
    assert rows(summarize_gate_failures(staged, by="event_type")) == [
        (march(1), "OLD", 1, 1, 1, 1, 1, 0.5, True),
        (march(1), "TEMP", 20, 1, 0, 0, 1, 0.5, False),
    ]


def test_device_audits_list_orphans_and_rank_by_quality_issues(spark):
    bad_lines = [
        line(0, day=""),
        line(0, day=""),
        line(1, "abc"),
        line(2, ""),
        " ,,,T,",
        ",,,T,",
    ]
    staged = staged_rows(spark, {march(1): bad_lines, march(3): [" ,,,,"]})
    devices = make_device_master(spark, "S01", "S02", "S03")
    orphans = find_orphan_devices(
        staged, devices, create_df(spark, [(1, " ", "", "", None)], EXTRACTS_SCHEMA)
    )
    assert rows(orphans) == [(" ", 2, 2, march(1), march(3), 1, True)]
    assert rows(build_quality_scorecard(staged, devices)) == [
        ("S01", 4, 2, 1, 1, 1, 0.5, 1),
        ("S02", 0, 0, 0, 0, 0, 0, 2),
        ("S03", 0, 0, 0, 0, 0, 0, 2),
    ]


def test_reports_arrival_delays_and_dependent_loads(spark):
    early_line = "S01,2024-03-05,2024-03-04,TEMP,1"
    loads = {
        march(1): [line(0)],
        march(2): [line(0), line(1)],
        march(3): [line(1), early_line],
    }
    staged = staged_rows(spark, loads)
    delays = rows(profile_arrival_delays(staged))
    assert delays[2:] == [(march(3), -2, 1, 1, 1, 0.5), (march(3), 2, 1, 1, 0, 1)]
    dependencies = [(1, 2, 1, 1), (1, 3, 2, 0), (2, 3, 1, 1)]
    assert rows(find_dependent_loads(staged)) == [
        (march(a), march(b), *rest) for a, b, *rest in dependencies
    ]


def test_file_audits_check_headers_records_and_arrivals(spark):
    deadline = datetime(2024, 3, 2, 4)
    header = "device_id,Device_ID,,Source_File,event_type"
    deliveries = [
        (1, "sharp", march(1), deadline, header),
        (2, "again", march(1), deadline + MICROSECOND, ""),
        (3, "third", march(3), deadline + 2 * DAY, ""),
    ]
    record_texts = ["", '"a,\nb",""', "1,2,3,4,5,"]
    files = create_df(spark, deliveries, FILES_SCHEMA)
    records = create_df(
        spark, ((n, 1, text) for n, text in enumerate(record_texts)), RECORDS_SCHEMA
    )

    findings = count_row_occurrences(
        audit_headers(files, records, list(SOURCE_FIELDS)), "field_number", "finding"
    )
    expected_findings = enumerate(
        ["known", "repeated", "unnamed", "reserved", "known"], 1
    )
    assert findings == dict.fromkeys(expected_findings, 1) | {(None, "missing"): 3}
    assert rows(audit_records(files, records))[0] == (1, march(1), 5, 1, 2, 1, 1, 1, 1)
    assert rows(
        audit_file_arrivals(files, records, staged_rows(spark, {march(2): [line(0)]}))
    ) == [
        (march(1), 2, "again", 0, 0, "replaced"),
        (march(2), 0, None, None, 1, "missing"),
        (march(3), 1, "third", 0, 0, "on_time"),
    ]
