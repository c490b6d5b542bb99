-- The cells in which a route has at least ten reports.
SELECT routeid, cell_y, cell_x FROM (${located}) GROUP BY ALL HAVING count(*) >= 10
