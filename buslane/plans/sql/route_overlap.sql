WITH served AS (SELECT *, count(*) OVER (PARTITION BY routeid) AS cells FROM (${served_cells}))
SELECT a.routeid AS routeid_a, b.routeid AS routeid_b, a.cells AS cells_a, b.cells AS cells_b,
       count(*) AS shared_cells, count(*) / (a.cells + b.cells - count(*)) AS jaccard
FROM served a JOIN served b USING (cell_y, cell_x)
WHERE a.routeid < b.routeid
GROUP BY 1, 2, 3, 4
