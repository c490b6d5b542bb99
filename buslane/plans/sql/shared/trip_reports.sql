-- Reports with the number of the vehicle's trip that they belong to.
SELECT *, sum(opens) OVER (PARTITION BY id ORDER BY event_time, record_id)::INT AS trip_no
FROM (
    SELECT *,
           CASE WHEN lag(routeid) OVER track = routeid AND lag(directionid) OVER track = directionid
                     AND event_time <= lag(event_time) OVER track + INTERVAL 600 SECOND
                THEN 0 ELSE 1 END AS opens
    FROM bus_status
    WHERE event_time IS NOT NULL AND directionid IS NOT NULL
    WINDOW track AS (PARTITION BY id ORDER BY event_time, record_id)
)
