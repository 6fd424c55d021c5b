"""Equivalent DuckDB SQL for each of the load queries."""

from sluiceway.sql_fragments import (
    BACKLOG,
    DELIVERIES,
    KEY,
    LATEST_FIRST,
    LINEAGE,
    NEWEST_STAGED,
    RUN_TIME,
    SOURCE_FIELDS,
    calendar,
    flagged_cte,
    loaded,
    registered,
    typed,
    usable_cte,
)

DAILY_LOAD = f"""
WITH {DELIVERIES},
newest AS (
    SELECT *, 1 AS turn FROM file_rows
    WHERE is_current AND logical_date = (SELECT max(logical_date) FROM feed_files)
),
{loaded("newest")}
SELECT * FROM new_core
"""

BACKFILL_FILES = f"""
WITH {DELIVERIES}, {calendar("feed_files")},
{loaded("(SELECT *, logical_date AS turn FROM file_rows WHERE is_current)")}
SELECT c.logical_date,
    CASE WHEN file_id IS NULL THEN 'missing_file' WHEN data_rows = 0 THEN 'empty'
        WHEN bad_header THEN 'bad_header' ELSE loads.status END AS status,
    coalesce(staged_rows, 0) AS staged_rows,
    coalesce(survivor_rows, 0) AS survivor_rows,
    (SELECT count(*) FROM new_core n WHERE n.logical_date = c.logical_date) AS core_rows
FROM calendar c
LEFT JOIN (FROM files WHERE is_current) USING (logical_date)
LEFT JOIN loads USING (logical_date)
"""

CORRECTED_FILE_RELOAD = f"""
WITH {DELIVERIES},
passes AS (
    SELECT 1 AS pass, {SOURCE_FIELDS}, {LINEAGE} FROM telemetry_raw
    WHERE logical_date IN (SELECT logical_date FROM files)
    UNION ALL
    SELECT 2, {SOURCE_FIELDS}, {LINEAGE} FROM telemetry_raw
    WHERE logical_date IN (SELECT logical_date FROM files WHERE is_current AND data_rows = 0)
    UNION ALL
    SELECT 2, {SOURCE_FIELDS}, {LINEAGE} FROM file_rows
    WHERE is_current AND logical_date IN (SELECT logical_date FROM telemetry_raw)
),
{loaded("(SELECT *, dense_rank() OVER (ORDER BY pass, logical_date) AS turn FROM passes)")}
SELECT * FROM new_core
"""

# CTEs for retained (``kept``) and new (``fresh``) staging rows, and their unpivoted non-null values
# (``cells``).
_RESTAGED = f"""{DELIVERIES},
fresh AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM file_rows WHERE is_current),
kept AS MATERIALIZED (
    SELECT *, -row_number() OVER () AS row_id
    FROM telemetry_raw ANTI JOIN fresh USING (logical_date)
),
cells AS (
    FROM (UNPIVOT (SELECT * EXCLUDE ({LINEAGE}) FROM kept) ON COLUMNS(* EXCLUDE row_id))
    UNION ALL
    FROM (SELECT row_id, unnest(names) AS name, unnest(fields) AS value FROM fresh)
    WHERE name IS NOT NULL AND value IS NOT NULL
)"""

STAGE_FILES = f"""
WITH {_RESTAGED},
extras AS (
    SELECT row_id, string_agg(name || '=' || value, '|' ORDER BY name) AS pairs FROM cells
    WHERE name NOT IN ('device_id', 'event_timestamp', 'event_date', 'event_type', 'metric_value')
    GROUP BY row_id
)
SELECT {SOURCE_FIELDS}, {LINEAGE}, coalesce(pairs, '') AS extra_fields
FROM (FROM kept UNION ALL BY NAME FROM fresh) LEFT JOIN extras USING (row_id)
"""

STAGING_SCHEMA_EVOLUTION = f"""
WITH {_RESTAGED},
all_columns AS (
    SELECT name, NULL::DATE AS added_on FROM staged_names
    WHERE name NOT IN ('logical_date', 'ingestion_ts', 'source_file')
    UNION ALL
    SELECT name, min(logical_date) FROM (SELECT unnest(names) AS name, logical_date FROM fresh)
    WHERE name NOT IN (FROM staged_names) GROUP BY name
)
SELECT name AS column_name, added_on,
    (SELECT count(*) FROM kept) + (SELECT count(*) FROM fresh) - count(value) AS null_rows,
    count(*) FILTER (value = '') AS empty_rows,
    count(*) FILTER (value <> '') AS filled_rows
FROM all_columns LEFT JOIN cells USING (name) GROUP BY name, added_on
"""

STAGE_APPEND_DELIVERIES = f"""
WITH {DELIVERIES},
staged AS (
    SELECT *, min(source_file) OVER same <> max(source_file) OVER same AS shared
    FROM (FROM telemetry_raw UNION ALL BY NAME FROM file_rows)
    WINDOW same AS (PARTITION BY logical_date, {SOURCE_FIELDS})
)
SELECT logical_date, source_file, count(*) AS staged_rows,
    count(DISTINCT ({SOURCE_FIELDS})) AS distinct_rows, count(*) FILTER (shared) AS shared_rows
FROM staged GROUP BY ALL
"""

VALIDATE_STAGING = f"""
WITH {flagged_cte("telemetry_raw")}, {calendar("telemetry_raw")}
SELECT logical_date, count(critical) AS total_rows, count(*) FILTER (critical) AS null_rows,
    null_rows / greatest(total_rows, 1) AS null_ratio, count(*) FILTER (orphan) AS orphan_rows,
    null_rows + orphan_rows AS rejected_rows, 20 * null_rows <= total_rows AS passed
FROM calendar LEFT JOIN judged USING (logical_date) GROUP BY logical_date
"""

QUARANTINE_REFRESH = f"""
WITH {flagged_cte("telemetry_raw")}
SELECT * FROM telemetry_rejects ANTI JOIN telemetry_raw USING (logical_date)
UNION ALL SELECT {SOURCE_FIELDS}, {LINEAGE}, 'CRITICAL_NULL', {RUN_TIME} FROM judged WHERE critical
UNION ALL SELECT {SOURCE_FIELDS}, {LINEAGE}, 'ORPHAN_DEVICE', {RUN_TIME} FROM judged WHERE orphan
"""

INVALID_TYPE_REJECTS = f"""
WITH {typed("telemetry_raw")}
SELECT {SOURCE_FIELDS}, {LINEAGE}, 'INVALID_TYPE' AS reject_reason,
    concat_ws(',', if(bad_ts, 'event_timestamp', NULL), if(bad_day, 'event_date', NULL),
        if(bad_metric, 'metric_value', NULL)) AS bad_fields
FROM typed WHERE malformed
"""

UPSERT_CORE = f"WITH {loaded(NEWEST_STAGED)} SELECT * FROM new_core"

BACKFILL_CORE = f"WITH {loaded(BACKLOG)} SELECT * FROM new_core"

TOLERANT_BACKFILL = f"WITH {loaded(BACKLOG, tolerant=True)} SELECT * FROM new_core"

RERUN_PAST_DATE = f"""
WITH with_rerun AS (
    FROM {BACKLOG}
    UNION ALL
    SELECT *, 'infinity'::DATE FROM telemetry_raw
    WHERE logical_date = (SELECT min(logical_date) FROM telemetry_raw)
),
{loaded("with_rerun")}
SELECT * FROM new_core
"""

RESUME_STOPPED_BACKFILL = f"""
WITH {loaded(BACKLOG)}
SELECT logical_date, status = 'loaded' AS loaded,
    if(row_number() OVER (ORDER BY logical_date) <= count(*) OVER () // 2, 1, 2) AS finished_in_run,
    coalesce(core_rows, 0) AS core_rows, metric_sum
FROM loads LEFT JOIN (
    SELECT logical_date, count(*) AS core_rows, sum(metric_value) AS metric_sum
    FROM new_core GROUP BY ALL) USING (logical_date)
"""

CONFIGURED_LOAD_LINEITEM = """
WITH judged AS (
    SELECT *, l_orderkey IS NULL OR l_linenumber IS NULL OR l_shipdate IS NULL AS critical,
        l_orderkey NOT IN (SELECT o_orderkey FROM orders) AS orphan
    FROM lineitem
)
SELECT l_orderkey, l_linenumber, l_shipdate, l_partkey, l_quantity, l_extendedprice,
    count(*) OVER line AS source_rows
FROM judged
WHERE (SELECT 20 * count(*) FILTER (critical) <= count(*) FROM judged)
WINDOW line AS (PARTITION BY l_orderkey, l_linenumber)
QUALIFY NOT bool_or(critical OR orphan) OVER line AND 1 = row_number() OVER (
    line ORDER BY l_shipdate DESC, l_partkey DESC NULLS LAST, l_quantity DESC NULLS LAST,
        l_extendedprice DESC NULLS LAST)
"""

WAREHOUSE_INIT = " UNION ALL ".join(
    f"""
SELECT '{layer}' AS layer, '{table}' AS table_name, name AS column_name,
    (SELECT count(*) FROM {source}) AS row_count,
    (SELECT count(*) FROM {source}) - value AS null_count
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM {source}) ON COLUMNS(*))
"""
    for layer, table, source in (
        ("staging", "telemetry_raw", "telemetry_raw"),
        ("staging", "telemetry_rejects", "telemetry_rejects"),
        ("core", "device_master", "device_master"),
        ("core", "telemetry", "telemetry_core"),
    )
)

CORE_PARTITION_REWRITE = """
SELECT event_timestamp::DATE AS key_date, count(*) AS readings,
    count(DISTINCT device_id) AS devices, count(*) - count(metric_value) AS null_metrics,
    sum(metric_value) AS metric_sum, min(event_timestamp) AS first_event_at,
    max(event_timestamp) AS last_event_at, count(DISTINCT logical_date) AS loads
FROM telemetry_core GROUP BY ALL
"""

MASTER_SYNC = f"""
WITH changes AS (
    SELECT * FROM device_extracts WHERE device_id <> ''
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY change_id DESC) = 1
)
SELECT *, 'kept' AS outcome FROM device_master ANTI JOIN changes USING (device_id)
UNION ALL
SELECT device_id, device_name, status, {RUN_TIME},
    if(device_id IN (SELECT device_id FROM device_master), 'updated', 'inserted')
FROM changes
"""

REJECT_REPLAY = f"""
WITH {usable_cte(registered("telemetry_rejects"))}
SELECT {SOURCE_FIELDS}, logical_date, coalesce(outcome, 'inserted') AS outcome,
    count(*) OVER (PARTITION BY {KEY}) AS reject_records
FROM usable LEFT JOIN (SELECT {KEY}, 'already_in_core' AS outcome FROM telemetry_core) USING ({KEY})
WHERE reject_reason = 'ORPHAN_DEVICE'
QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY {LATEST_FIRST}) = 1
"""

EVOLVED_COLUMN_PROMOTION = rf"""
WITH {usable_cte(registered("telemetry_raw"))},
promoted AS (
    SELECT {SOURCE_FIELDS}, logical_date, ingestion_ts, nullif(firmware, '') AS firmware,
        CASE WHEN regexp_full_match(battery_pct, '\d{{1,3}}') THEN try_cast(battery_pct AS INT) END
            AS battery_pct
    FROM usable
)
SELECT * EXCLUDE ingestion_ts FROM promoted
QUALIFY 1 = row_number() OVER (
    PARTITION BY {KEY}
    ORDER BY {LATEST_FIRST}, firmware DESC NULLS LAST, battery_pct DESC NULLS LAST)
UNION ALL BY NAME
SELECT * EXCLUDE updated_at FROM telemetry_core ANTI JOIN promoted USING ({KEY})
"""

DATABASE_STAGE_LOAD = f"""
WITH {flagged_cte("telemetry_raw")},
cells AS (SELECT logical_date, ingestion_ts, orphan, unnest([{SOURCE_FIELDS}]) AS cell FROM judged)
SELECT logical_date, count(*) // 5 AS staged_rows, count(*) - count(cell) AS null_fields,
    count(*) FILTER (cell = '') AS empty_fields,
    coalesce(sum(length(cell)), 0)::BIGINT AS text_length,
    count(*) FILTER (orphan) // 5 AS orphan_rows, max(ingestion_ts) AS last_ingestion_ts
FROM cells GROUP BY ALL
"""

STAGE_LONG_FILE = f"""
WITH {DELIVERIES},
numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM file_rows),
extras AS (
    SELECT row_id, string_agg(name || '=' || value, '|' ORDER BY name) AS pairs
    FROM (SELECT row_id, unnest(names) AS name, unnest(fields) AS value FROM numbered)
    WHERE name NOT IN ('device_id', 'event_timestamp', 'event_date', 'event_type', 'metric_value')
    GROUP BY row_id
)
SELECT {SOURCE_FIELDS}, {LINEAGE}, coalesce(pairs, '') AS extra_fields
FROM numbered LEFT JOIN extras USING (row_id)
"""

DATABASE_STAGE_WIDENING = f"""
WITH {DELIVERIES},
fresh AS (FROM file_rows WHERE is_current),
cells AS (
    FROM (UNPIVOT (SELECT * EXCLUDE (ingestion_ts, source_file) FROM telemetry_raw)
        ON COLUMNS(* EXCLUDE logical_date))
    UNION ALL
    SELECT logical_date, unnest(names), unnest(fields) FROM fresh
),
all_columns AS (
    SELECT name, NULL::DATE AS added_on FROM staged_names
    WHERE name NOT IN ('logical_date', 'ingestion_ts', 'source_file')
    UNION ALL
    SELECT name, min(logical_date) FROM cells WHERE name NOT IN (FROM staged_names) GROUP BY name
),
sizes AS (
    SELECT logical_date, count(*) AS all_rows
    FROM (SELECT logical_date FROM telemetry_raw UNION ALL SELECT logical_date FROM fresh)
    GROUP BY logical_date
)
SELECT logical_date, name AS column_name, added_on, all_rows - count(value) AS null_rows,
    count(*) FILTER (value = '') AS empty_rows, count(*) FILTER (value <> '') AS filled_rows,
    coalesce(sum(length(value)), 0)::BIGINT AS text_length
FROM (FROM sizes, all_columns) LEFT JOIN cells USING (logical_date, name)
GROUP BY logical_date, name, added_on, all_rows
"""

DATA_CONTRACT_CHECK = f"""
WITH {typed("telemetry_raw")},
breaches AS (
    SELECT 'known_type' AS rule_name, * FROM typed WHERE coalesce(event_type, '')
        NOT IN ('AIR_TEMP', 'REL_HUMIDITY', 'LINE_VOLTS', 'VIBRATION', 'CO2_PPM', 'PRESSURE_HPA')
    UNION ALL SELECT 'humidity_range', * FROM typed
    WHERE event_type = 'REL_HUMIDITY' AND metric NOT BETWEEN 0 AND 100
    UNION ALL SELECT 'not_in_future', * FROM typed WHERE ts > ingestion_ts
    UNION ALL SELECT 'firmware_format', * FROM typed
    WHERE firmware <> '' AND NOT regexp_full_match(firmware, '[0-9]+[.][0-9]+[.][0-9]+')
)
SELECT rule_name, {SOURCE_FIELDS}, {LINEAGE}, firmware, battery_pct, note FROM breaches
"""

LOAD_ROLLBACK = f"""
WITH {loaded(BACKLOG)},
withdrawn AS (SELECT {KEY} FROM writes WHERE turn = (SELECT min(turn) FROM writes)),
remaining AS (
    FROM (
        SELECT *, 'kept' AS outcome FROM writes WHERE turn > (SELECT min(turn) FROM writes)
        UNION ALL BY NAME SELECT *, 'restored' AS outcome FROM telemetry_core)
    QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY turn DESC NULLS LAST) = 1
)
SELECT {KEY}, event_date, metric_value, logical_date, coalesce(outcome, 'deleted') AS outcome
FROM withdrawn LEFT JOIN remaining USING ({KEY})
"""

# Load IDs are omitted because they change on every run.
LOAD_RUN_LINEAGE = f"""
WITH {DELIVERIES},
{loaded("(SELECT *, arrival AS turn FROM file_rows)")},
last_writes AS (SELECT max(turn) AS turn FROM writes GROUP BY {KEY})
SELECT file_id, logical_date,
    (SELECT count(*) FROM judged WHERE turn = files.arrival) AS staged_rows,
    (SELECT count(*) FROM judged WHERE turn = files.arrival AND (critical OR orphan))
        AS rejected_rows,
    (SELECT count(*) FROM writes WHERE turn = files.arrival) AS written_rows,
    (SELECT count(*) FROM last_writes WHERE turn = files.arrival) AS core_rows
FROM files
"""
