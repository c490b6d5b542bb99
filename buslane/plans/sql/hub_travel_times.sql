WITH RECURSIVE used AS (
    SELECT *, {'y': cell_y, 'x': cell_x} AS cell FROM (${located}) WHERE t IS NOT NULL
), flagged AS (
    SELECT *, if(lag(cell) OVER track = cell AND t - lag(t) OVER track <= 120, 0, 1) AS opens
    FROM used
    WINDOW track AS (PARTITION BY id ORDER BY t, record_id)
), visits AS (
    SELECT id, visit, cell, min(t) AS began, max(t) AS ended
    FROM (SELECT *, sum(opens) OVER (PARTITION BY id ORDER BY t, record_id) AS visit FROM flagged)
    GROUP BY ALL
), edges AS (
    SELECT a.cell AS here, b.cell AS there,
           greatest(sum(b.began - a.began) // count(*), 1)::BIGINT AS cost
    FROM visits a JOIN visits b ON b.id = a.id AND b.visit = a.visit + 1
    WHERE b.began - a.ended <= 120
      AND greatest(abs(a.cell.y - b.cell.y), abs(a.cell.x - b.cell.x)) = 1
    GROUP BY ALL
), hubs AS (
    SELECT cell
    FROM used
    GROUP BY routeid, cell
    QUALIFY row_number() OVER (PARTITION BY routeid ORDER BY count(*) DESC, cell) = 1
), best(cell, way) USING KEY (cell) AS (
    SELECT DISTINCT cell, {'seconds': 0::BIGINT, 'hub': cell} FROM hubs
    UNION ALL
    SELECT there, min({'seconds': b.way.seconds + cost, 'hub': b.way.hub}) AS offer
    FROM best b JOIN edges ON here = b.cell LEFT JOIN recurring.best k ON k.cell = there
    GROUP BY there
    HAVING min(k.way) IS NULL OR offer < min(k.way)
)
SELECT cell.y AS cell_y, cell.x AS cell_x, way.seconds AS travel_s, way.hub.y AS hub_y,
       way.hub.x AS hub_x
FROM best
