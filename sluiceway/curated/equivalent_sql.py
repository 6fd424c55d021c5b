"""DuckDB SQL equivalents of the curated queries that have deterministic results."""

from sluiceway.sql_fragments import KEY, NEWEST_STAGED, loaded

CURATED_DAILY_MART = """
SELECT event_date, device_id, event_type, device_name, status, count(*) AS readings,
    count(*) - count(metric_value) AS null_metrics, min(metric_value) AS min_value,
    max(metric_value) AS max_value, avg(metric_value::DOUBLE) AS avg_value,
    arg_max(metric_value, event_timestamp) FILTER (metric_value IS NOT NULL) AS closing_value
FROM telemetry_core LEFT JOIN device_master USING (device_id) GROUP BY ALL
"""

CURATED_FLEET_ROLLUP = """
WITH readings AS (
    SELECT date_trunc('week', event_date)::DATE AS week_start, event_type, status, device_id,
        metric_value
    FROM telemetry_core LEFT JOIN device_master USING (device_id)
)
SELECT grouping(week_start, event_type, status)::INT AS rollup_level,
    week_start, event_type, status, count(*) AS readings, count(DISTINCT device_id) AS devices,
    count(*) - count(metric_value) AS null_metrics,
    CASE WHEN grouping(event_type) = 0 THEN avg(metric_value::DOUBLE) END AS avg_value
FROM readings GROUP BY CUBE (week_start, event_type, status) HAVING count(*) > 0
"""

LATEST_READINGS = """
SELECT device_id, event_type, device_name, event_timestamp, metric_value,
    lag(event_timestamp) OVER sensor AS previous_timestamp,
    lag(metric_value) OVER sensor AS previous_value
FROM telemetry_core LEFT JOIN device_master USING (device_id)
WHERE metric_value IS NOT NULL AND event_timestamp <= TIMESTAMP '2025-02-25 06:00:00'
WINDOW sensor AS (PARTITION BY device_id, event_type ORDER BY event_timestamp)
QUALIFY lead(event_timestamp) OVER sensor IS NULL
"""

CURATED_MART_REFRESH = f"""
WITH {loaded(NEWEST_STAGED)},
affected AS (
    SELECT event_date FROM writes
    UNION SELECT event_date FROM telemetry_core SEMI JOIN writes USING ({KEY})
)
SELECT event_date, event_type, count(*) AS readings, count(DISTINCT device_id) AS devices,
    sum(metric_value) AS metric_sum, event_date IN (FROM affected) AS refreshed
FROM new_core GROUP BY event_date, event_type
"""

_CHANGES = """
changes AS (
    FROM device_extracts WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY device_id, updated_at ORDER BY change_id DESC) = 1
)"""

MASTER_HISTORY = f"""
WITH {_CHANGES},
versions AS (
    FROM changes WHERE device_id <> ''
    WINDOW device AS (PARTITION BY device_id ORDER BY updated_at)
    QUALIFY row_number() OVER device = 1
        OR device_name IS DISTINCT FROM lag(device_name) OVER device
        OR status IS DISTINCT FROM lag(status) OVER device
)
SELECT device_id, (row_number() OVER history)::INT AS version_no, device_name, status,
    updated_at AS valid_from, lead(updated_at) OVER history AS valid_to,
    valid_to IS NULL AS is_current
FROM versions WINDOW history AS (PARTITION BY device_id ORDER BY updated_at)
"""

STATUS_AT_READING_TIME = f"""
WITH {_CHANGES}
SELECT r.device_id, event_timestamp, event_type, metric_value, change_id, status,
    c.updated_at AS status_since
FROM telemetry_core r
ASOF LEFT JOIN changes c ON r.device_id = c.device_id AND r.event_timestamp >= c.updated_at
"""

CURATED_FRESHNESS_CHECK = """
WITH sides AS (
    SELECT event_date, device_id, event_type, count(*) AS held, max(updated_at) AS held_at,
        count(*) FILTER (updated_at <= '2025-02-24 06:00:00') AS shown,
        max(updated_at) FILTER (updated_at <= '2025-02-24 06:00:00') AS shown_at
    FROM telemetry_core GROUP BY ALL
),
days AS (
    SELECT event_date, event_type FROM sides UNION SELECT DATE '2025-02-24', event_type FROM sides
)
SELECT event_date, event_type, coalesce(sum(held), 0)::BIGINT AS core_readings,
    coalesce(sum(shown), 0)::BIGINT AS mart_readings, count(*) FILTER (shown = 0) AS missing_groups,
    count(*) FILTER (shown BETWEEN 1 AND held - 1) AS stale_groups,
    (epoch_us(max(held_at)) - epoch_us(max(shown_at))) // 1000000 AS lag_seconds,
    CASE WHEN core_readings = 0 THEN 'no_data' WHEN mart_readings = 0 THEN 'unpublished'
        WHEN mart_readings < core_readings THEN 'behind' ELSE 'current' END AS finding
FROM days LEFT JOIN sides USING (event_date, event_type) GROUP BY event_date, event_type
"""
