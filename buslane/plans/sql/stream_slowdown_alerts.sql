WITH usual AS (
    SELECT routeid, hour(event_time) AS hour_of_day, avg(kph) AS usual_kph
    FROM bus_status_backup
    WHERE kph BETWEEN 0 AND 120
    GROUP BY ALL
), windows AS (
    SELECT routeid, time_bucket(INTERVAL 5 MINUTE, epoch_ms(event_time)) AS window_start,
           count(*) AS reports, avg(kph) AS mean_kph
    FROM (${inserted_reports})
    WHERE kph BETWEEN 0 AND 120
    GROUP BY ALL
)
SELECT w.*, usual_kph
FROM windows w JOIN usual u ON u.routeid = w.routeid AND hour_of_day = hour(window_start)
WHERE reports >= 10 AND mean_kph < 0.7 * usual_kph
