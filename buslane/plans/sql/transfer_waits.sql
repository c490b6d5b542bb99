WITH arrivals AS (
    SELECT *, (routeid, cell_y, cell_x) AS place
    FROM (${located})
    WHERE t IS NOT NULL
    WINDOW track AS (PARTITION BY id ORDER BY t, record_id)
    QUALIFY NOT coalesce(t - lag(t) OVER track <= 600 AND lag(place) OVER track = place, false)
), connections AS (
    SELECT a.record_id, a.routeid AS from_routeid, b.routeid AS to_routeid, min(b.t - a.t) AS wait
    FROM arrivals a JOIN arrivals b USING (cell_y, cell_x)
    WHERE a.routeid <> b.routeid AND b.t - a.t BETWEEN 0 AND 1800
    GROUP BY ALL
)
SELECT from_routeid, to_routeid, count(*) AS connections, avg(wait) AS mean_wait_s,
       count(*) FILTER (wait <= 300) AS quick_connections
FROM connections
GROUP BY ALL
