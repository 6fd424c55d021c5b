"""Common table expressions shared by the ``equivalent_sql`` modules.

Those modules provide a reference implementation of each query in DuckDB SQL, assuming the snapshot
tables are registered under their own names. They are written for clarity rather than scale; the
tests compare the Spark jobs' results against them.
"""

RUN_TIME = "TIMESTAMP '2025-04-07 04:00:00'"
KEY = "device_id, event_timestamp, event_type"
SOURCE_FIELDS = "device_id, event_timestamp, event_date, event_type, metric_value"
LINEAGE = "logical_date, ingestion_ts, source_file"
LATEST_FIRST = "logical_date DESC, ingestion_ts DESC NULLS LAST, metric_value DESC NULLS LAST, event_date DESC"


def typed(source: str) -> str:
    """Build the ``typed`` CTE, adding parsed ``ts``, ``day`` and ``metric`` plus validation flags."""
    return rf"""
parsed AS (
    SELECT *,
        CASE WHEN event_timestamp NOT LIKE '0000%' AND regexp_full_match(event_timestamp,
            '\d{{4}}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?'
            || '(Z|[+-]\d\d(:\d\d)?)?)?')
        THEN try_cast(regexp_extract(event_timestamp, '^.{{10}}([ T][\d:.]+)?') AS TIMESTAMP)
        END AS ts,
        CASE WHEN event_date NOT LIKE '0000%' AND regexp_full_match(event_date, '\d{{4}}-\d\d-\d\d')
        THEN try_cast(event_date AS DATE) END AS day,
        CASE WHEN regexp_full_match(metric_value, '[+-]?\d{{1,20}}(\.\d{{1,18}})?')
        THEN try_cast(metric_value AS DECIMAL(38, 18)) END AS metric
    FROM {source}
),
typed AS (
    SELECT *,
        '' IN (coalesce(device_id, ''), coalesce(event_timestamp, ''), coalesce(event_date, ''))
            AS critical,
        coalesce(event_timestamp, '') <> '' AND ts IS NULL AS bad_ts,
        coalesce(event_date, '') <> '' AND day IS NULL AS bad_day,
        coalesce(metric_value, '') <> '' AND metric IS NULL AS bad_metric,
        bad_ts OR bad_day OR bad_metric AS malformed
    FROM parsed
)"""


def flagged_cte(source: str) -> str:
    """Build the ``judged`` CTE: ``typed`` plus an ``orphan`` flag for devices not in the master."""
    return f"""{typed(source)},
judged AS (
    SELECT *, coalesce(device_id, '') <> ''
        AND device_id NOT IN (SELECT device_id FROM device_master) AS orphan
    FROM typed
)"""


def usable_cte(source: str) -> str:
    """Build the ``usable`` CTE: source rows that conform to the core schema, cast to its types."""
    return f"""{typed(source)},
usable AS (
    SELECT * REPLACE (ts AS event_timestamp, day AS event_date, metric AS metric_value)
    FROM typed WHERE NOT critical AND NOT malformed AND event_type IS NOT NULL
)"""


def registered(table: str) -> str:
    """Build a subquery selecting the table's rows whose device is in the device master."""
    return f"(SELECT * FROM {table} SEMI JOIN device_master USING (device_id))"


def calendar(table: str) -> str:
    """Build the ``calendar`` CTE: a daily date spine from the table's min to max logical date."""
    return f"""
calendar AS (
    SELECT unnest(generate_series(min(logical_date), max(logical_date), INTERVAL 1 DAY))::DATE
        AS logical_date
    FROM {table}
)"""


def loaded(source: str, tolerant: bool = False) -> str:
    """Build CTEs that simulate loading the source, one load per ``turn`` value in ascending order.

    Defines ``survivors``, ``loads`` (with a ``status``), ``writes`` and ``new_core``.
    """
    invalid_row_clause = "OR malformed OR event_type IS NULL" if tolerant else ""
    duplicate_check = (
        "false"
        if tolerant
        else "count(*) > count(DISTINCT (device_id, ts, event_type))"
    )
    return f"""{flagged_cte(source)},
survivors AS (
    SELECT * FROM judged
    QUALIFY NOT bool_or(critical OR orphan {invalid_row_clause}) OVER (PARTITION BY turn, {KEY})
),
loads AS (
    SELECT turn, logical_date, staged_rows, critical_rows, orphan_rows,
        coalesce(survivor_rows, 0) AS survivor_rows,
        CASE WHEN 20 * critical_rows > staged_rows THEN 'gate_failed'
            WHEN aborts THEN 'upsert_failed' ELSE 'loaded' END AS status
    FROM (
        SELECT turn, logical_date, count(*) AS staged_rows,
            count(*) FILTER (critical) AS critical_rows, count(*) FILTER (orphan) AS orphan_rows
        FROM judged GROUP BY ALL)
    LEFT JOIN (
        SELECT turn, count(*) AS survivor_rows,
            bool_or(malformed OR event_type IS NULL) OR {duplicate_check} AS aborts
        FROM survivors GROUP BY turn) USING (turn)
),
writes AS (
    SELECT device_id, ts AS event_timestamp, day AS event_date, event_type, metric AS metric_value,
        logical_date, ingestion_ts, turn
    FROM survivors WHERE turn IN (SELECT turn FROM loads WHERE status = 'loaded')
),
new_core AS (
    SELECT * FROM telemetry_core ANTI JOIN writes USING ({KEY})
    UNION ALL
    SELECT {SOURCE_FIELDS}, logical_date, {RUN_TIME} FROM writes
    QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY turn DESC, {LATEST_FIRST}) = 1
)"""


def _fields(line_expr: str) -> str:
    return f"""list_transform(
        regexp_extract_all(',' || {line_expr}, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END)"""


BACKLOG = "(SELECT *, logical_date AS turn FROM telemetry_raw)"
NEWEST_STAGED = (
    f"(FROM {BACKLOG} WHERE turn = (SELECT max(logical_date) FROM telemetry_raw))"
)

# Defines ``records`` (data rows as lists of fields), ``files`` (with header ``names`` and
# validation results) and ``file_rows`` (the source fields of the files that can be staged).
DELIVERIES = f"""
staged_names AS (SELECT column_name AS name FROM (DESCRIBE telemetry_raw)),
records AS (
    SELECT file_id, record_text, {_fields("record_text")} AS fields
    FROM feed_records WHERE record_text <> ''
),
headers AS (
    SELECT *, CASE WHEN line = '' THEN [] ELSE {_fields("line")} END AS names
    FROM (SELECT *, regexp_replace(header_line, '^' || chr(65279), '') AS line FROM feed_files)
),
header_names AS (
    SELECT file_id, unnest(names) AS name, generate_subscripts(names, 1) AS field_number
    FROM headers
),
sound_headers AS (
    SELECT file_id FROM header_names GROUP BY file_id
    HAVING count(DISTINCT lower(name)) = count(*)
        AND bool_and(lower(name) NOT IN ('', 'logical_date', 'ingestion_ts', 'source_file'))
        AND bool_and(name IN (FROM staged_names)
            OR lower(name) NOT IN (SELECT lower(name) FROM staged_names))
),
files AS (
    SELECT *, file_id NOT IN (FROM sound_headers) AS bad_header,
        (SELECT count(*) FROM records r WHERE r.file_id = h.file_id) AS data_rows,
        row_number() OVER (PARTITION BY logical_date ORDER BY arrived_at DESC, file_id DESC) = 1
            AS is_current,
        row_number() OVER (ORDER BY arrived_at, file_id) AS arrival
    FROM headers h
),
file_rows AS (
    SELECT file_id, logical_date, is_current, arrival, names, fields,
        {RUN_TIME} AS ingestion_ts, file_path AS source_file,
        fields[list_position(names, 'device_id')] AS device_id,
        fields[list_position(names, 'event_timestamp')] AS event_timestamp,
        fields[list_position(names, 'event_date')] AS event_date,
        fields[list_position(names, 'event_type')] AS event_type,
        fields[list_position(names, 'metric_value')] AS metric_value
    FROM files JOIN records USING (file_id) WHERE NOT bad_header
)"""
