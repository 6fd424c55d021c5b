"""DuckDB SQL equivalents of the audit queries."""

from sluiceway.sql_fragments import (
    BACKLOG,
    DELIVERIES,
    KEY,
    LATEST_FIRST,
    LINEAGE,
    SOURCE_FIELDS,
    calendar,
    flagged_cte,
    loaded,
    registered,
    typed,
    usable_cte,
)

LOAD_REPORT = f"""
WITH {loaded(BACKLOG)}
SELECT logical_date, staged_rows, critical_rows AS critical_rejects,
    critical_rows / staged_rows AS null_ratio, orphan_rows AS orphan_rejects, status,
    (SELECT count(*) FROM new_core n WHERE n.logical_date = loads.logical_date) AS core_rows
FROM loads
"""

UPSERT_COUNTS = f"""
WITH {loaded(BACKLOG)},
stored AS (
    SELECT c.logical_date,
        bool_and(w.turn IS NULL OR w.turn >= c.logical_date) AS there_before,
        bool_and(w.turn IS NULL OR w.turn > c.logical_date) AS there_after
    FROM telemetry_core c LEFT JOIN writes w USING ({KEY}) GROUP BY {KEY}, c.logical_date
),
written AS (
    SELECT w.logical_date,
        c.logical_date IS NULL AND w.turn = min(w.turn) OVER (PARTITION BY {KEY}) AS inserts
    FROM writes w LEFT JOIN telemetry_core c USING ({KEY})
)
SELECT logical_date, count(*) FILTER (there_before) AS before_count,
    count(*) FILTER (there_after) + count(inserts) AS after_count,
    count(*) FILTER (inserts) AS inserted_rows, count(*) FILTER (NOT inserts) AS updated_rows
FROM loads LEFT JOIN (FROM stored UNION ALL BY NAME FROM written) USING (logical_date)
GROUP BY logical_date
"""

ROW_RECONCILIATION = f"""
WITH {loaded(BACKLOG)},
fates AS (
    SELECT logical_date, CASE WHEN critical THEN 'critical' WHEN orphan THEN 'orphan'
        WHEN bool_or(critical) OVER (PARTITION BY turn, {KEY}) THEN 'shadowed'
        WHEN turn IN (SELECT turn FROM loads WHERE status <> 'loaded') THEN 'held' END AS fate
    FROM judged
    UNION ALL
    SELECT logical_date, if(turn = max(turn) OVER (PARTITION BY {KEY}), 'live', 'superseded')
    FROM writes
)
SELECT logical_date, count(fate) AS staged_rows,
    count(*) FILTER (fate = 'critical') AS critical_rows,
    count(*) FILTER (fate = 'orphan') AS orphan_rows,
    count(*) FILTER (fate = 'shadowed') AS shadowed_rows,
    count(*) FILTER (fate = 'held') AS held_rows,
    count(*) FILTER (fate = 'superseded') AS superseded_rows,
    count(*) FILTER (fate = 'live') AS live_rows
FROM fates GROUP BY ALL
"""

CORE_CONSTRAINT_CHECK = f"""
WITH {loaded(BACKLOG)},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY turn, device_id, ts, event_type) AS copy
    FROM survivors
)
SELECT logical_date, count(copy) AS survivor_rows,
    count(copy) FILTER (event_type IS NULL) AS null_types,
    count(*) FILTER (bad_ts) AS bad_timestamps,
    count(*) FILTER (bad_day) AS bad_dates,
    count(*) FILTER (bad_metric) AS bad_metrics,
    count(*) FILTER (copy = 2 AND ts IS NOT NULL AND event_type IS NOT NULL) AS repeated_keys,
    null_types + bad_timestamps + bad_dates + bad_metrics + repeated_keys > 0 AS would_abort
FROM (SELECT logical_date FROM loads) LEFT JOIN numbered USING (logical_date) GROUP BY logical_date
"""

_KEYED_ROWS_CTES = f"""{typed("telemetry_raw")},
keyed AS (FROM typed WHERE device_id <> '' AND event_type IS NOT NULL AND ts IS NOT NULL)"""

DUPLICATE_KEY_VIOLATIONS = f"""
WITH {_KEYED_ROWS_CTES}
SELECT logical_date, device_id, ts AS event_timestamp, event_type, count(*) AS row_count,
    count(DISTINCT keyed.event_timestamp) AS timestamp_spellings,
    count(DISTINCT coalesce(metric_value, '')) AS metric_variants
FROM keyed GROUP BY logical_date, device_id, ts, event_type HAVING count(*) > 1
"""

DEDUP_LATEST = f"""
WITH {usable_cte("telemetry_raw")}
SELECT {SOURCE_FIELDS}, logical_date, ingestion_ts,
    count(*) OVER (PARTITION BY {KEY}) AS source_rows
FROM usable QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY {LATEST_FIRST}) = 1
"""

PENDING_CORE_CHANGES = f"""
WITH {usable_cte(registered("telemetry_raw"))},
winners AS (FROM usable QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY {LATEST_FIRST}) = 1)
SELECT {KEY},
    CASE WHEN c.event_date IS NULL THEN 'insert'
        WHEN c.event_date = w.event_date AND c.metric_value IS NOT DISTINCT FROM w.metric_value
        THEN 'unchanged' ELSE 'update' END AS change_kind,
    c.metric_value AS old_metric, w.metric_value AS new_metric,
    c.event_date AS old_event_date, w.event_date AS new_event_date, w.logical_date
FROM winners w LEFT JOIN telemetry_core c USING ({KEY})
"""

READING_VERSION_HISTORY = f"""
WITH {usable_cte("telemetry_raw")},
versions AS (
    SELECT 1 AS layer, {KEY}, logical_date, NULL AS source_file, metric_value FROM telemetry_core
    UNION ALL
    SELECT 2, {KEY}, logical_date, source_file, metric_value FROM usable
    QUALIFY 1 = row_number() OVER (
        PARTITION BY {KEY}, logical_date
        ORDER BY ingestion_ts DESC, metric_value DESC NULLS LAST, source_file DESC)
)
SELECT {KEY}, (row_number() OVER in_order)::INT AS version_no, logical_date, source_file,
    metric_value, lag(metric_value) OVER in_order AS previous_metric,
    row_number() OVER in_order = count(*) OVER reading AS is_latest
FROM versions
WINDOW reading AS (PARTITION BY {KEY}),
    in_order AS (PARTITION BY {KEY} ORDER BY layer, logical_date)
QUALIFY count(*) OVER reading > 1
"""

RERUN_CASCADE = f"""
WITH RECURSIVE {_KEYED_ROWS_CTES},
sent AS (SELECT DISTINCT device_id, ts, event_type, logical_date FROM keyed),
links AS (
    SELECT a.logical_date AS rerun_date, b.logical_date AS affected_date, count(*) AS shared_keys
    FROM sent a JOIN sent b USING (device_id, ts, event_type)
    WHERE a.logical_date < b.logical_date GROUP BY ALL
),
paths AS (
    SELECT rerun_date, affected_date, 1 AS hops FROM links
    UNION
    SELECT p.rerun_date, l.affected_date, hops + 1
    FROM paths p JOIN links l ON l.rerun_date = p.affected_date
)
SELECT rerun_date, affected_date, min(hops) AS hops, coalesce(max(shared_keys), 0) AS shared_keys
FROM paths LEFT JOIN links USING (rerun_date, affected_date) GROUP BY ALL
"""

EXCLUDE_REJECTED_KEYS = f"""
SELECT {SOURCE_FIELDS}, logical_date
FROM (FROM telemetry_raw UNION ALL BY NAME FROM telemetry_rejects)
QUALIFY count(reject_reason) OVER (PARTITION BY logical_date, {KEY}) = 0
"""

SILENTLY_DROPPED_ROWS = f"""
WITH {flagged_cte("telemetry_raw")}
SELECT {SOURCE_FIELDS}, logical_date, source_file,
    count(*) FILTER (critical OR orphan) OVER (PARTITION BY logical_date, {KEY}) AS rejected_twins
FROM judged QUALIFY rejected_twins > 0 AND NOT critical AND NOT orphan
"""

GATE_FAILURE_BREAKDOWN = f"""
WITH {typed("telemetry_raw")},
failed AS (
    SELECT logical_date, count(*) AS all_rows, count(*) FILTER (critical) AS all_critical
    FROM typed GROUP BY ALL HAVING 20 * all_critical > all_rows
)
SELECT logical_date, firmware, count(*) AS staged_rows, count(*) FILTER (critical) AS critical_rows,
    count(*) FILTER (coalesce(device_id, '') = '') AS blank_device_ids,
    count(*) FILTER (coalesce(event_timestamp, '') = '') AS blank_timestamps,
    count(*) FILTER (coalesce(event_date, '') = '') AS blank_dates,
    critical_rows / all_critical AS share_of_critical,
    20 * (all_critical - critical_rows) <= all_rows - staged_rows AS passes_without
FROM typed JOIN failed USING (logical_date) GROUP BY logical_date, firmware, all_rows, all_critical
"""

ORPHAN_DEVICES = f"""
WITH {flagged_cte("telemetry_raw")}
SELECT device_id, count(*) AS orphan_rows, count(DISTINCT logical_date) AS load_days,
    min(logical_date) AS first_seen, max(logical_date) AS last_seen,
    count(DISTINCT nullif(event_type, '')) AS event_types,
    coalesce(device_id IN (SELECT device_id FROM device_extracts), false) AS known_upstream
FROM judged WHERE orphan GROUP BY device_id
"""

_NORMALIZED_DEVICE_ID = """translate(
    trim(device_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"""

# Two strings are within one edit if their common prefix and suffix leave at most one character.
ORPHAN_MATCH_SUGGESTIONS = f"""
WITH orphans AS (
    SELECT device_id, {_NORMALIZED_DEVICE_ID} AS a, count(*) AS orphan_rows
    FROM telemetry_raw ANTI JOIN device_master USING (device_id) WHERE device_id <> '' GROUP BY ALL
),
known AS (SELECT device_id AS known_id, {_NORMALIZED_DEVICE_ID} AS b FROM device_master),
near AS (
    SELECT device_id, known_id, (a <> b)::INT AS distance
    FROM orphans JOIN known ON abs(length(a) - length(b)) <= 1 AND levenshtein(a, b) <= 4
    WHERE a = b OR list_bool_or([
        left(a, i) = left(b, i)
        AND right(a, greatest(length(a), length(b)) - i - 1)
            = right(b, greatest(length(a), length(b)) - i - 1)
        FOR i IN range(greatest(length(a), length(b)))])
)
SELECT device_id, orphan_rows, count(known_id) AS candidates,
    first(known_id ORDER BY distance, known_id) AS suggested_id, min(distance) AS distance
FROM orphans LEFT JOIN near USING (device_id) GROUP BY device_id, orphan_rows
"""

DEVICE_QUALITY_SCORECARD = f"""
WITH {typed("telemetry_raw")},
scores AS (
    SELECT device_id, count(logical_date) AS staged_rows,
        count(logical_date) FILTER ('' IN (coalesce(event_timestamp, ''), coalesce(event_date, '')))
            AS critical_rows,
        count(*) FILTER (malformed) AS malformed_rows,
        count(logical_date) FILTER (coalesce(metric_value, '') = '') AS blank_metric_rows,
        count(*) - count(DISTINCT (logical_date, {SOURCE_FIELDS})) AS repeated_rows
    FROM device_master LEFT JOIN typed USING (device_id) GROUP BY device_id
)
SELECT *, critical_rows / greatest(staged_rows, 1) AS critical_ratio,
    rank() OVER (ORDER BY critical_rows DESC) AS worst_rank
FROM scores
"""

HEADER_DRIFT = f"""
WITH {DELIVERIES}
SELECT file_id, field_number::INT AS field_number, name AS column_name,
    CASE WHEN name = '' THEN 'unnamed'
        WHEN lower(name) IN ('logical_date', 'ingestion_ts', 'source_file') THEN 'reserved'
        WHEN field_number > min(field_number) OVER (PARTITION BY file_id, lower(name))
        THEN 'repeated'
        WHEN name IN (FROM staged_names) THEN 'known' ELSE 'new' END AS finding,
    data_rows
FROM header_names JOIN files USING (file_id) WHERE data_rows > 0
UNION ALL
SELECT file_id, NULL, name, 'missing', data_rows
FROM (SELECT *, unnest(string_split('{SOURCE_FIELDS}', ', ')) AS name FROM files)
WHERE data_rows > 0 AND NOT list_contains(names, name)
"""

CSV_RECORD_AUDIT = f"""
WITH {DELIVERIES}
SELECT f.file_id, logical_date, len(names)::INT AS header_fields,
    (SELECT count(*) FROM feed_records r WHERE r.file_id = f.file_id AND record_text = '')
        AS empty_lines,
    data_rows,
    count(*) FILTER (len(fields) < len(names)) AS short_rows,
    count(*) FILTER (len(fields) > len(names)) AS long_rows,
    count(*) FILTER (contains(record_text, chr(10))) AS multiline_rows,
    coalesce(sum(len([x FOR x IN fields[:len(names)] IF x = ''])), 0)::BIGINT AS empty_fields
FROM files f LEFT JOIN records USING (file_id) GROUP BY f.file_id, logical_date, names, data_rows
"""

FILE_ARRIVAL_AUDIT = f"""
WITH {DELIVERIES}, {calendar("feed_files")},
timed AS (SELECT *, arrived_at > logical_date + INTERVAL 28 HOUR AS late FROM files)
SELECT c.logical_date, count(file_id) AS deliveries,
    max(file_path) FILTER (is_current) AS current_file,
    max(data_rows) FILTER (is_current) AS file_rows,
    (SELECT count(*) FROM telemetry_raw r WHERE r.logical_date = c.logical_date) AS staged_rows,
    CASE WHEN count(file_id) = 0 THEN 'missing' WHEN bool_and(late) THEN 'late'
        WHEN bool_or(late AND is_current) THEN 'replaced' ELSE 'on_time' END AS finding
FROM calendar c LEFT JOIN timed USING (logical_date) GROUP BY c.logical_date
"""

REDELIVERY_DIFF = f"""
WITH {DELIVERIES},
delivered AS (FROM file_rows SEMI JOIN telemetry_raw USING (logical_date) WHERE is_current),
held AS (FROM telemetry_raw SEMI JOIN delivered USING (logical_date))
SELECT logical_date, {SOURCE_FIELDS}, count(*) - count(file_id) AS staged_count,
    count(file_id) AS file_count
FROM (FROM delivered UNION ALL BY NAME FROM held)
GROUP BY logical_date, {SOURCE_FIELDS} HAVING staged_count <> file_count
"""

TYPED_READINGS = f"""
WITH {typed("telemetry_raw")}
SELECT device_id, ts AS event_timestamp, day AS event_date, event_type, metric AS metric_value,
    logical_date, bad_ts AS timestamp_malformed, bad_day AS date_malformed,
    bad_metric AS metric_malformed
FROM typed
"""

STAGING_COLUMN_PROFILE = f"""
WITH cells AS (
    SELECT logical_date, column_name, value,
        count(*) OVER (PARTITION BY logical_date, column_name, value) AS copies
    FROM telemetry_raw
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE ({LINEAGE}))))
)
SELECT logical_date, column_name, count(*) AS total_rows, count(*) - count(value) AS null_rows,
    count(*) FILTER (value = '') AS empty_rows,
    count(*) FILTER (value LIKE ' %' OR value LIKE '% ') AS padded_rows,
    count(DISTINCT nullif(value, '')) AS distinct_values,
    max(length(nullif(value, '')))::INT AS max_length,
    first(value ORDER BY copies DESC, value) FILTER (value <> '') AS top_value,
    max(copies) FILTER (value <> '') AS top_count
FROM cells GROUP BY ALL
"""

LATE_ARRIVAL_PROFILE = f"""
WITH {typed("telemetry_raw")},
delays AS (
    SELECT *, (logical_date - ts::DATE)::INT AS delay_days,
        cume_dist() OVER (PARTITION BY logical_date ORDER BY ts::DATE DESC) AS share
    FROM typed WHERE ts IS NOT NULL
)
SELECT logical_date, delay_days, count(*) AS readings,
    count(DISTINCT nullif(device_id, '')) AS devices,
    count(*) FILTER (day <> ts::DATE) AS date_mismatches, max(share) AS cumulative_share
FROM delays GROUP BY ALL
"""

UNBACKED_CORE_ROWS = f"""
WITH {loaded(BACKLOG)},
sent AS (SELECT DISTINCT logical_date, device_id, ts AS event_timestamp, event_type FROM judged),
kept AS (SELECT logical_date, device_id, ts AS event_timestamp, event_type FROM survivors)
SELECT {SOURCE_FIELDS}, logical_date, coalesce(failed, cause, 'withdrawn') AS cause
FROM (FROM telemetry_core SEMI JOIN telemetry_raw USING (logical_date))
LEFT JOIN (SELECT *, 'rejected' AS cause FROM sent) USING (logical_date, {KEY})
LEFT JOIN (SELECT DISTINCT *, 'load_failed' AS failed FROM kept) USING (logical_date, {KEY})
ANTI JOIN writes USING (logical_date, {KEY})
"""

QUARANTINE_DRIFT = f"""
WITH {flagged_cte("telemetry_raw")},
held AS (
    SELECT logical_date, reject_reason, {SOURCE_FIELDS}
    FROM telemetry_rejects SEMI JOIN telemetry_raw USING (logical_date)
),
due AS (
    SELECT logical_date, 'CRITICAL_NULL', {SOURCE_FIELDS} FROM judged WHERE critical
    UNION ALL SELECT logical_date, 'ORPHAN_DEVICE', {SOURCE_FIELDS} FROM judged WHERE orphan
),
kinds AS (
    SELECT *, 'stored' AS kind FROM held
    UNION ALL SELECT *, 'due' FROM due
    UNION ALL SELECT *, 'stale' FROM (FROM held EXCEPT ALL FROM due)
    UNION ALL SELECT *, 'missing' FROM (FROM due EXCEPT ALL FROM held)
)
SELECT logical_date, reject_reason,
    count(*) FILTER (kind = 'stored') AS stored_records,
    count(*) FILTER (kind = 'due') AS due_records,
    count(*) FILTER (kind = 'stale') AS stale_records,
    count(*) FILTER (kind = 'missing') AS missing_records
FROM kinds GROUP BY ALL
"""

REJECT_REMEDIATION = f"""
WITH {flagged_cte("telemetry_rejects")},
states AS (
    SELECT r.logical_date, reject_reason,
        CASE WHEN c.updated_at >= r.rejected_at THEN 'resolved'
            WHEN coalesce(r.device_id, '') = '' OR ts IS NULL OR r.event_type IS NULL
                THEN 'untraceable'
            WHEN critical OR orphan OR malformed THEN 'open' ELSE 'replayable' END AS state
    FROM judged r LEFT JOIN telemetry_core c
        ON c.device_id = r.device_id AND c.event_timestamp = ts AND c.event_type = r.event_type
)
SELECT logical_date, reject_reason, count(*) AS records,
    count(*) FILTER (state = 'resolved') AS resolved_records,
    count(*) FILTER (state = 'replayable') AS replayable_records,
    count(*) FILTER (state = 'untraceable') AS untraceable_records,
    count(*) FILTER (state = 'open') AS open_records
FROM states GROUP BY ALL
"""

_ADDED_COLUMN_VALUES = """(
    SELECT *, value AS device_id, value AS event_timestamp, value AS event_date,
        value AS metric_value
    FROM (UNPIVOT (SELECT logical_date, firmware, battery_pct, note FROM telemetry_raw)
        ON firmware, battery_pct, note)
    WHERE value <> '')"""

PROMOTION_CANDIDATES = rf"""
WITH {typed(_ADDED_COLUMN_VALUES)},
tries AS (
    SELECT name, value, logical_date, unnest(range(6)) AS place,
        unnest(['int', 'bigint', 'decimal(38,18)', 'date', 'timestamp_ntz', 'string']) AS kind,
        unnest([whole AND try_cast(value AS INT) NOTNULL,
            whole AND try_cast(value AS BIGINT) NOTNULL,
            metric NOTNULL, day NOTNULL, ts NOTNULL, true]) AS fits
    FROM (SELECT *, regexp_full_match(value, '[+-]?\d+') AS whole FROM typed)
)
SELECT name AS column_name, min(logical_date) AS first_filled, count(*) AS filled_rows,
    count(DISTINCT value) AS distinct_values, kind AS suggested_type,
    count(*) FILTER (NOT fits) AS unfit_rows
FROM tries GROUP BY name, place, kind HAVING 20 * unfit_rows <= filled_rows
QUALIFY place = min(place) OVER (PARTITION BY name)
"""
