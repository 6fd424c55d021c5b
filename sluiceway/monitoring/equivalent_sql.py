"""DuckDB SQL equivalents of the exact (non-approximate) monitoring queries."""

from sluiceway.sql_fragments import calendar

SLA_MISSES = """
WITH steps AS (
    SELECT feed_name, logical_date, logical_date + INTERVAL 30 HOUR AS deadline,
        TIMESTAMP '2025-02-24 07:00:00' AS checked_at,
        unnest(['extract', 'validate', 'upsert']) AS step, unnest([1, 2, 3]) AS place
    FROM (SELECT DISTINCT feed_name, logical_date FROM task_runs)
),
finishes AS (
    SELECT feed_name, logical_date, step, place, deadline, checked_at,
        min(finished_at) FILTER (state = 'success' AND finished_at <= checked_at) AS finish
    FROM steps LEFT JOIN task_runs USING (feed_name, logical_date, step) GROUP BY ALL
)
SELECT feed_name, logical_date, step, deadline, finish AS finished_at,
    (epoch_us(coalesce(finish, checked_at)) - epoch_us(deadline)) // 1000000 AS late_seconds,
    arg_min(step, place) FILTER (finish IS NULL OR finish > deadline)
        OVER (PARTITION BY feed_name, logical_date) AS blocking_step
FROM finishes QUALIFY step <> 'extract' AND coalesce(finish, checked_at) > deadline
"""

FAILED_STEP_ALERTS = """
SELECT feed_name, logical_date, step, attempt_id, count(*) OVER same_step AS tries,
    finished_at AS failed_at,
    (SELECT message FROM task_logs l
        WHERE l.attempt_id = r.attempt_id AND severity = 'ERROR' AND message IS NOT NULL
        ORDER BY logged_at DESC, message DESC LIMIT 1) AS last_error
FROM task_runs r
WINDOW same_step AS (PARTITION BY feed_name, logical_date, step)
QUALIFY state = 'failed'
    AND row_number() OVER (same_step ORDER BY try_number DESC, attempt_id DESC) = 1
"""

TASK_RUN_STATISTICS = """
WITH tries AS (
    SELECT *, CASE WHEN finished_at >= started_at
        THEN (epoch_us(finished_at) - epoch_us(started_at)) // 1000000 END AS seconds
    FROM task_runs
),
steps AS (
    SELECT feed_name, step, count(*) AS tries, count(*) FILTER (state = 'failed') AS failed_tries,
        count(*) FILTER (state = 'failed' AND seconds >= 2700) AS timeouts,
        count(*) - count(finished_at) AS unfinished_tries,
        count(DISTINCT logical_date) FILTER (try_number > 1) AS retried_dates,
        list(seconds ORDER BY seconds) FILTER (state = 'success' AND seconds IS NOT NULL) AS times
    FROM tries GROUP BY ALL
)
SELECT * EXCLUDE times, times[(len(times) + 1) // 2] AS median_seconds,
    times[(95 * len(times) + 99) // 100] AS p95_seconds
FROM steps
"""

LOG_METRICS = r"""
WITH lines AS (
    SELECT feed_name, logged_at, attempt_id, message, string_split_regex(message, '[ =]') AS words,
        words[1] AS event, try_cast(words[3] AS DATE) AS day
    FROM task_logs JOIN task_runs USING (attempt_id)
    WHERE regexp_full_match(message, replace(replace(replace(
        'staging_load_complete logical_date=D rows=N file=T'
        || '|dq_metrics logical_date=D total_rows=N null_rows=N null_ratio=T'
        || '|dq_rejections logical_date=D rejected_rows=N'
        || '|core_upsert_complete logical_date=D before_count=N after_count=N',
        'D', '\d{4}-\d\d-\d\d'), 'N', '\d{1,18}'), 'T', '[^\n]+'))
),
last_lines AS (
    SELECT feed_name, day, event,
        try_cast(words[5] AS BIGINT) AS a, try_cast(words[7] AS BIGINT) AS b
    FROM lines WHERE year(day) >= 1
    QUALIFY 1 = row_number() OVER (
        PARTITION BY feed_name, day, event ORDER BY logged_at DESC, attempt_id DESC, message DESC)
)
SELECT feed_name, day AS logical_date,
    max(a) FILTER (event = 'staging_load_complete') AS staged_rows,
    max(a) FILTER (event = 'dq_metrics') AS total_rows,
    max(b) FILTER (event = 'dq_metrics') AS null_rows,
    max(a) FILTER (event = 'dq_rejections') AS rejected_rows,
    max(a) FILTER (event = 'core_upsert_complete') AS before_count,
    max(b) FILTER (event = 'core_upsert_complete') AS after_count
FROM last_lines GROUP BY ALL
"""

FRESHNESS_CHECK = """
WITH checked AS (SELECT *, TIMESTAMP '2025-02-24 06:00:00' AS as_of FROM device_master)
SELECT device_id, status, max(event_timestamp) FILTER (event_timestamp <= as_of) AS last_event_at,
    (epoch_us(as_of) - epoch_us(last_event_at)) // 1000000 AS lag_seconds,
    coalesce(last_event_at >= as_of - INTERVAL 24 HOUR, false) AS is_fresh,
    count(*) FILTER (event_timestamp > as_of) AS future_rows
FROM checked LEFT JOIN telemetry_core USING (device_id) GROUP BY device_id, status, as_of
"""

LOAD_VOLUME_ANOMALIES = f"""
WITH {calendar("telemetry_raw")},
days AS (
    SELECT logical_date, count(source_file) AS staged_rows,
        coalesce(list(DISTINCT device_id) FILTER (device_id <> ''), []) AS ids
    FROM calendar LEFT JOIN telemetry_raw USING (logical_date) GROUP BY logical_date
),
compared AS (
    SELECT *, coalesce(lag(ids) OVER (ORDER BY logical_date), []) AS earlier_ids,
        quantile_disc(nullif(staged_rows, 0), 0.5)
            OVER (ORDER BY logical_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS baseline_rows
    FROM days
)
SELECT logical_date, staged_rows, len(ids) AS devices,
    len(earlier_ids) - len(list_intersect(earlier_ids, ids)) AS lost_devices, baseline_rows,
    CASE WHEN staged_rows = 0 THEN 'missing' WHEN baseline_rows IS NULL THEN 'no_baseline'
        WHEN 2 * staged_rows < baseline_rows THEN 'low'
        WHEN 2 * staged_rows > 3 * baseline_rows THEN 'high' ELSE 'normal' END AS finding
FROM compared
"""
