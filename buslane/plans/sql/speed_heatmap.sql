SELECT cells_per_degree, floor(lat * cells_per_degree)::INT AS cell_y,
       floor(lon * cells_per_degree)::INT AS cell_x, count(*) AS reports,
       count(DISTINCT id) AS vehicles, count(DISTINCT routeid) AS routes, avg(kph) AS mean_kph
FROM (${located}), unnest([50, 200, 800]) AS levels(cells_per_degree)
WHERE kph BETWEEN 0 AND 120
GROUP BY 1, 2, 3
