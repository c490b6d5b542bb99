WITH flagged AS (
    SELECT *,
           if(kph = 0 AND lag(kph) OVER track = 0 AND t - lag(t) OVER track <= 120, 0, 1) AS opens
    FROM (${located})
    WHERE t IS NOT NULL
    WINDOW track AS (PARTITION BY id ORDER BY t, record_id)
), runs AS (
    SELECT *, sum(opens) OVER (PARTITION BY id ORDER BY t, record_id) AS run FROM flagged
)
SELECT id, min(event_time) AS start_time, max(event_time) AS end_time,
       max(t) - min(t) AS duration_s, count(*) AS reports,
       first(routeid ORDER BY t, record_id) AS routeid, first(lat ORDER BY t, record_id) AS lat,
       first(lon ORDER BY t, record_id) AS lon
FROM runs
WHERE kph = 0
GROUP BY id, run
HAVING duration_s >= 60
