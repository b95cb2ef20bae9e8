"""DuckDB SQL queries for the typed sensor log table and the sensor analyses."""


def _is_number(field_index: int) -> str:
    return rf"regexp_full_match(replace(fields[{field_index}], '.', ''), '[+-]?(\d+,?\d*|,\d+)')"


def _measure(field_index: int, precision: int) -> str:
    """Build SQL to parse a measure. Truncates to three decimals before casting, which is enough to round to two."""
    number = rf"regexp_replace(replace(fields[{field_index}], '.', ''), ',(\d{{0,3}})\d*', '.\1')"
    rounded = f"round(try_cast({number} AS DECIMAL(38,3)), 2)"
    return f"if({_is_number(field_index)}, try_cast({rounded} AS DECIMAL({precision},2)), NULL)"


_LOG_LINES_CTE = r"""
log_lines AS (
    SELECT *, if(regexp_full_match(fields[1], '\d+'), try_cast(fields[1] AS INT), NULL) AS device_number,
           if(strftime(try_cast(fields[2] AS DATE), '%Y-%m-%d') = fields[2] AND length(fields[2]) = 10
              AND fields[2] >= '0001', try_cast(fields[2] AS DATE), NULL) AS reading_date
    FROM (SELECT *, [trim(field, ' ') FOR field IN split(line_text, ';')] AS fields FROM sensor_log_lines)
),
kept_lines AS (FROM log_lines WHERE len(fields) = 7 AND device_number IS NOT NULL AND reading_date IS NOT NULL)"""

READINGS_CTE = rf"""{_LOG_LINES_CTE},
readings AS (
    SELECT file_id, line_no, device_number, reading_date + try_cast(fields[3] AS TIME) AS read_at,
           {_measure(4, 4)} AS temperature, {_measure(5, 4)} AS humidity,
           {_measure(6, 6)} AS co2, {_measure(7, 4)} AS dew_point
    FROM kept_lines WHERE regexp_full_match(fields[3], '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
),
settled AS (
    FROM readings
    QUALIFY row_number() OVER (PARTITION BY device_number, read_at ORDER BY file_id DESC, line_no DESC) = 1
)"""

_TABLE_MEASURES = (
    ("temperature", 4, 4),
    ("humidity", 5, 4),
    ("co2", 6, 5),
    ("dew_point", 7, 4),
)

SENSOR_LOG_INGEST = f"""
WITH {_LOG_LINES_CTE}
SELECT device_number, reading_date, nullif(split(line_text, ';')[3], '') AS reading_time,
       {", ".join(f"{_measure(field, precision)} AS {name}" for name, field, precision in _TABLE_MEASURES)}
FROM kept_lines"""

_FAILED_MEASURE_CONVERSIONS = " UNION ALL ".join(
    f"""SELECT file_id, line_no, '{name}', if({_is_number(field)}, 'overflow', 'not_a_number'), fields[{field}]
        FROM kept_lines WHERE fields[{field}] <> '' AND {_measure(field, precision)} IS NULL"""
    for name, field, precision in _TABLE_MEASURES
)
SENSOR_CONVERSION_AUDIT = f"""
WITH {_LOG_LINES_CTE}
SELECT file_id, line_no,
       CASE WHEN len(fields) IS DISTINCT FROM 7 THEN 'line' WHEN device_number IS NULL THEN 'device_number'
            ELSE 'reading_date' END AS field_name,
       'rejected' AS problem,
       CASE field_name WHEN 'line' THEN line_text WHEN 'device_number' THEN fields[1] ELSE fields[2] END AS raw_text
FROM log_lines ANTI JOIN kept_lines USING (file_id, line_no)
UNION ALL {_FAILED_MEASURE_CONVERSIONS}"""

SENSOR_DAILY_SUMMARY = f"""
WITH {READINGS_CTE}
SELECT device_number, read_at::DATE AS reading_date, count(*) AS reading_count,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature, avg(humidity) AS mean_humidity,
       max(co2) AS max_co2, count(*) FILTER (co2 >= 1000) AS high_co2_count
FROM settled GROUP BY ALL"""

SENSOR_LOGGING_GAPS = f"""
WITH {READINGS_CTE}
SELECT *, date_diff('second', gap_start, gap_end) AS gap_seconds, (gap_seconds + 60) // 120 - 1 AS missed_readings
FROM (SELECT device_number, lag(read_at) OVER (PARTITION BY device_number ORDER BY read_at) AS gap_start,
             read_at AS gap_end
      FROM settled)
WHERE gap_seconds >= 180"""

SENSOR_CO2_EPISODES = f"""
WITH {READINGS_CTE},
marked AS (
    SELECT *, (lag(co2) OVER timeline >= 1000
               AND read_at - lag(read_at) OVER timeline <= INTERVAL 300 SECONDS) IS NOT TRUE AS starts
    FROM settled WHERE co2 IS NOT NULL WINDOW timeline AS (PARTITION BY device_number ORDER BY read_at)
)
SELECT device_number, min(read_at) AS started_at, max(read_at) AS ended_at, count(*) AS reading_count,
       max(co2) AS peak_co2
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY device_number ORDER BY read_at) AS episode
      FROM marked WHERE co2 >= 1000)
GROUP BY device_number, episode"""

SENSOR_DEW_POINT_IMPUTATION = f"""
WITH {READINGS_CTE},
moments AS (
    SELECT avg(t) AS mean_t, avg(h) AS mean_h, avg(d) AS mean_d, var_pop(t) AS tt, var_pop(h) AS hh,
           covar_pop(t, h) AS th, covar_pop(t, d) AS td, covar_pop(h, d) AS hd
    FROM (SELECT temperature::DOUBLE AS t, humidity::DOUBLE AS h, dew_point::DOUBLE AS d FROM settled)
    WHERE t + h + d IS NOT NULL
)
SELECT device_number, read_at, temperature, humidity,
       (SELECT mean_d + ((td * hh - hd * th) * (temperature - mean_t) + (hd * tt - td * th) * (humidity - mean_h))
                        / (tt * hh - th * th)
        FROM moments WHERE tt * hh - th * th > 1e-12 * tt * hh) AS predicted_dew_point
FROM settled WHERE temperature IS NOT NULL AND humidity IS NOT NULL AND dew_point IS NULL"""

_NULL_MEASURES = " + ".join(
    f"({_measure(field, precision)} IS NULL)::INT"
    for _, field, precision in _TABLE_MEASURES
)
SENSOR_STRICT_LOAD = f"""
WITH {_LOG_LINES_CTE},
judged AS (
    SELECT file_id, line_no, len(fields) = 7 AS is_raw, {_NULL_MEASURES} AS nulls,
           CASE WHEN is_raw AND device_number IS NULL THEN 'device_number'
                WHEN is_raw AND reading_date IS NULL THEN 'reading_date' END AS fault
    FROM log_lines
)
SELECT file_id, if(count(fault) > 0, 'failed', 'loaded') AS status, count(*) FILTER (is_raw) AS raw_rows,
       if(status = 'loaded', raw_rows, 0) AS loaded_rows,
       if(status = 'loaded', coalesce(sum(nulls) FILTER (is_raw), 0), 0)::BIGINT AS null_measures,
       min(line_no) FILTER (fault IS NOT NULL) AS bad_line_no,
       min_by(fault, line_no) FILTER (fault IS NOT NULL) AS bad_field
FROM judged GROUP BY file_id"""
