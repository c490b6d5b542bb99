WITH arrivals AS (
    SELECT *, (routeid, directionid, cell_y, cell_x) AS place
    FROM (${located})
    WHERE t IS NOT NULL AND directionid IS NOT NULL
    WINDOW track AS (PARTITION BY id ORDER BY t, record_id)
    QUALIFY NOT coalesce(t - lag(t) OVER track <= 600 AND lag(place) OVER track = place, false)
), gaps AS (
    SELECT *, t - lag(t) OVER stop AS gap
    FROM arrivals
    WINDOW stop AS (PARTITION BY place ORDER BY t, record_id)
    QUALIFY lag(id) OVER stop <> id AND gap BETWEEN 1 AND 3600
)
SELECT routeid, directionid, cell_y, cell_x, count(*) AS headways, avg(gap) AS mean_headway_s,
       max(gap) AS max_headway_s, sum(gap * gap) / (2 * sum(gap)) AS expected_wait_s
FROM gaps
GROUP BY ALL
