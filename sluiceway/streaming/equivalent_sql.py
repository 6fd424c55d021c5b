"""DuckDB batch SQL equivalent to the final result of each streaming query."""

from sluiceway.sql_fragments import (
    DELIVERIES,
    KEY,
    LATEST_FIRST,
    LINEAGE,
    SOURCE_FIELDS,
    flagged_cte,
    loaded,
    registered,
    typed,
    usable_cte,
)

CATCHUP_NEW_FILES = f"""
WITH {DELIVERIES}, {loaded("(SELECT *, arrival AS turn FROM file_rows)")}
SELECT * FROM new_core
"""

STREAM_CORE_UPSERT = f"""
WITH {usable_cte(registered("telemetry_raw"))},
winners AS (
    SELECT {SOURCE_FIELDS}, logical_date FROM usable
    QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY {LATEST_FIRST}) = 1
),
applied AS (
    SELECT w.* FROM winners w LEFT JOIN telemetry_core c USING ({KEY})
    WHERE c.logical_date IS NULL OR c.logical_date <= w.logical_date
)
SELECT * FROM applied
UNION ALL SELECT {SOURCE_FIELDS}, logical_date FROM telemetry_core ANTI JOIN applied USING ({KEY})
"""

STREAM_QUARANTINE = f"""
WITH {flagged_cte("telemetry_raw")}
SELECT {SOURCE_FIELDS}, {LINEAGE}, 'CRITICAL_NULL' AS reject_reason FROM judged WHERE critical
UNION ALL SELECT {SOURCE_FIELDS}, {LINEAGE}, 'ORPHAN_DEVICE' FROM judged WHERE orphan
"""

STREAM_DEDUP = f"SELECT DISTINCT {SOURCE_FIELDS}, logical_date FROM telemetry_raw"

STREAM_QUALITY_METRICS = f"""
WITH {flagged_cte("telemetry_raw")}
SELECT logical_date, count(*) AS total_rows, count(*) FILTER (critical) AS null_rows,
    count(*) FILTER (orphan) AS orphan_rows, null_rows / total_rows AS null_ratio,
    20 * null_rows <= total_rows AS passed, max(ingestion_ts) AS last_ingestion_ts
FROM judged GROUP BY logical_date
"""

STREAM_HOURLY_WINDOWS = f"""
WITH {usable_cte(registered("telemetry_raw"))}
SELECT date_trunc('hour', event_timestamp) AS window_start, event_type, count(*) AS readings,
    count(*) - count(metric_value) AS null_metrics, min(metric_value) AS min_value,
    max(metric_value) AS max_value, avg(metric_value::DOUBLE) AS avg_value
FROM usable GROUP BY ALL
"""

STREAM_DEVICE_FRESHNESS = f"""
WITH {typed("telemetry_raw")}
SELECT device_id, count(ts) AS readings, max(ts) AS last_event_at,
    CASE WHEN max(ts) IS NULL THEN 'never'
        WHEN max(ts) < (SELECT max(ingestion_ts) FROM telemetry_raw) - INTERVAL 24 HOUR THEN 'stale'
        ELSE 'fresh' END AS freshness
FROM device_master LEFT JOIN (FROM typed WHERE ts <= ingestion_ts) USING (device_id)
GROUP BY device_id
"""

STREAM_DEVICE_SESSIONS = f"""
WITH {typed("telemetry_raw")},
marked AS (
    SELECT device_id, ts,
        ts > lag(ts) OVER (PARTITION BY device_id ORDER BY ts) + INTERVAL 12 HOUR AS opens
    FROM typed WHERE device_id <> '' AND ts IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY device_id ORDER BY ts) AS session
    FROM marked
)
SELECT device_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS readings
FROM numbered GROUP BY device_id, session
"""
