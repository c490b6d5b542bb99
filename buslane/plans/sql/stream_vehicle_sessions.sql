WITH flagged AS (
    SELECT *, if(event_time - lag(event_time) OVER track <= 1800000, 0, 1) AS opens
    FROM (${inserted_reports})
    WHERE id IS NOT NULL
    WINDOW track AS (PARTITION BY id ORDER BY event_time)
)
SELECT id, epoch_ms(min(event_time)) AS start_time, epoch_ms(max(event_time)) AS end_time,
       count(*) AS reports, count(DISTINCT routeid) AS routes
FROM (SELECT *, sum(opens) OVER (PARTITION BY id ORDER BY event_time) AS session FROM flagged)
GROUP BY id, session
