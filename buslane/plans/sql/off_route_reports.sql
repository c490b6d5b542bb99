WITH used AS (
    SELECT *, count(DISTINCT (id, event_time::DATE)) OVER (PARTITION BY routeid) AS route_days
    FROM (${located})
    WHERE t IS NOT NULL
), corridor AS (
    SELECT routeid, cell_y, cell_x, count(DISTINCT (id, event_time::DATE)) AS days
    FROM used
    GROUP BY routeid, cell_y, cell_x, route_days
    HAVING days >= 3 AND 20 * days >= route_days
)
SELECT record_id, id, routeid, event_time, cell_y, cell_x
FROM used u
WHERE routeid IN (SELECT routeid FROM corridor)
  AND NOT EXISTS (
      FROM corridor c
      WHERE c.routeid = u.routeid
        AND abs(c.cell_y - u.cell_y) <= 1 AND abs(c.cell_x - u.cell_x) <= 1
  )
