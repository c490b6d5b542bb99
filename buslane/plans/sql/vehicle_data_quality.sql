WITH checked AS (
    SELECT id, event_time::DATE AS service_date, secssincereport > 90 AS is_stale,
           abs(lat) > 90 OR abs(lon) > 180 OR (lat = 0 AND lon = 0) AS is_misplaced,
           kph < 0 OR kph > 120 AS is_too_fast,
           coalesce(heading < 0 OR heading > 359, true) AS is_lost,
           coalesce(NOT predictable, false) AS is_distrusted
    FROM bus_status
)
SELECT id, service_date, count(*) AS reports, count(*) FILTER (is_stale) AS stale,
       count(*) FILTER (is_misplaced) AS bad_position, count(*) FILTER (is_too_fast) AS bad_speed,
       count(*) FILTER (is_lost) AS bad_heading, count(*) FILTER (is_distrusted) AS unpredictable,
       avg((NOT (is_stale OR is_misplaced OR is_too_fast OR is_lost OR is_distrusted))::INT)
           AS clean_share
FROM checked
GROUP BY ALL
