"""DuckDB SQL equivalents of the sensor queries."""

from sluiceway.sql_fragments import KEY

_MEASURED = f"""
measured AS (SELECT {KEY}, metric_value FROM telemetry_core WHERE metric_value IS NOT NULL)"""
_SENSOR = "PARTITION BY device_id, event_type"

HOURLY_RESAMPLE = f"""
WITH {_MEASURED},
offers AS (
    SELECT *, date_trunc('hour', event_timestamp) + to_hours(unnest(range(7))) AS grid_time
    FROM measured
)
SELECT device_id, event_type, grid_time, arg_max(metric_value, event_timestamp) AS metric_value,
    max(event_timestamp) AS observed_at
FROM offers WHERE event_timestamp <= grid_time AND grid_time < event_timestamp + INTERVAL 6 HOUR
GROUP BY ALL
"""

ROLLING_DAY_STATISTICS = f"""
SELECT {KEY}, metric_value, count(metric_value) OVER last_day AS window_count,
    min(metric_value) OVER last_day AS window_min, max(metric_value) OVER last_day AS window_max,
    avg(metric_value::DOUBLE) OVER last_day AS window_avg
FROM telemetry_core
WINDOW last_day AS (
    {_SENSOR} ORDER BY epoch_us(event_timestamp)
    RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
"""

REPORTING_GAPS = f"""
WITH intervals AS (
    SELECT device_id, event_type,
        lag(event_timestamp) OVER ({_SENSOR} ORDER BY event_timestamp) AS gap_start,
        event_timestamp AS gap_end, epoch_us(gap_end) - epoch_us(gap_start) AS micros
    FROM telemetry_core
),
compared AS (SELECT *, quantile_disc(micros, 0.5) OVER ({_SENSOR}) AS usual FROM intervals)
SELECT device_id, event_type, gap_start, gap_end, micros / 1e6 AS gap_seconds,
    usual / 1e6 AS usual_seconds
FROM compared WHERE micros > 3 * usual AND micros > 3600000000
"""

STUCK_SENSOR_RUNS = f"""
WITH {_MEASURED},
islands AS (
    SELECT *, row_number() OVER ({_SENSOR} ORDER BY event_timestamp)
        - row_number() OVER ({_SENSOR}, metric_value ORDER BY event_timestamp) AS island
    FROM measured
)
SELECT device_id, event_type, min(event_timestamp) AS run_start, max(event_timestamp) AS run_end,
    metric_value, count(*) AS readings
FROM islands GROUP BY device_id, event_type, metric_value, island HAVING count(*) >= 6
"""

METRIC_OUTLIERS = f"""
WITH {_MEASURED},
centred AS (
    SELECT *, quantile_disc(metric_value, 0.5) OVER ({_SENSOR}) AS series_median,
        metric_value - series_median AS deviation
    FROM measured QUALIFY count(*) OVER ({_SENSOR}) >= 10
),
scaled AS (SELECT *, quantile_disc(abs(deviation), 0.5) OVER ({_SENSOR}) AS mad FROM centred)
SELECT {KEY}, metric_value, series_median, mad::DOUBLE AS series_mad,
    deviation::DOUBLE / mad::DOUBLE AS score
FROM scaled WHERE mad > 0 AND abs(deviation) > 6 * mad
"""

CLIPPED_METRIC_LIMITS = f"""
WITH RECURSIVE {_MEASURED},
passes AS (
    SELECT device_id, event_type, metric_value, metric_value::DOUBLE AS x, 0 AS pass FROM measured
    UNION ALL
    SELECT * REPLACE (pass + 1 AS pass) FROM passes WHERE pass < 10
    WINDOW sensor AS ({_SENSOR})
    QUALIFY min(x) OVER sensor = max(x) OVER sensor
        OR abs(x - avg(x) OVER sensor) <= 3.0000000003 * stddev_samp(x) OVER sensor
),
figures AS (
    SELECT device_id, event_type, pass, count(*) AS kept_readings, avg(x) AS mean_value,
        if(min(x) = max(x), 0, stddev_samp(x)) AS stddev_value,
        min(metric_value) AS min_value, max(metric_value) AS max_value
    FROM passes GROUP BY ALL
)
SELECT device_id, event_type, max(kept_readings) OVER ({_SENSOR}) AS readings, kept_readings,
    (count(DISTINCT kept_readings) OVER ({_SENSOR}) - 1)::INT AS rounds,
    mean_value, stddev_value, min_value, max_value
FROM figures QUALIFY pass = 10 AND readings >= 2
"""
