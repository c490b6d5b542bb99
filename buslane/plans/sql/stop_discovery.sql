WITH RECURSIVE standing AS (
    SELECT id, routeid, lat, lon, floor(lat * 5000)::INT AS y, floor(lon * 5000)::INT AS x
    FROM (${located})
    WHERE kph = 0
), dense AS (
    SELECT y, x FROM standing GROUP BY ALL HAVING count(DISTINCT id) >= 3
), reached AS (
    SELECT y, x, y AS far_y, x AS far_x FROM dense
    UNION
    SELECT r.y, r.x, d.y, d.x
    FROM reached r
    JOIN dense d ON d.y BETWEEN far_y - 1 AND far_y + 1 AND d.x BETWEEN far_x - 1 AND far_x + 1
), stops AS (
    SELECT y, x, min({'y': far_y, 'x': far_x}) AS stop FROM reached GROUP BY ALL
)
SELECT stop.y AS cell_y, stop.x AS cell_x, count(DISTINCT (y, x)) AS cells, count(*) AS reports,
       count(DISTINCT id) AS vehicles, count(DISTINCT routeid) AS routes, avg(lat) AS lat,
       avg(lon) AS lon
FROM standing JOIN stops USING (y, x)
GROUP BY stop
