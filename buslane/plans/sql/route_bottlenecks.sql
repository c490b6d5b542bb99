WITH used AS (
    SELECT *, avg(kph) OVER (PARTITION BY routeid) AS route_mean_kph
    FROM (${located})
    WHERE kph BETWEEN 0 AND 120
), cells AS (
    SELECT routeid, cell_y, cell_x, count(*) AS reports, sum(kph) / count(*) AS mean_kph,
           route_mean_kph
    FROM used
    GROUP BY ALL
    HAVING count(*) >= 20
)
SELECT routeid,
       row_number() OVER (PARTITION BY routeid ORDER BY mean_kph, cell_y, cell_x)::INT AS slow_rank,
       * EXCLUDE (routeid)
FROM cells
QUALIFY slow_rank <= 5
