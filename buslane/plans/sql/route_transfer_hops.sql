WITH RECURSIVE served AS (${served_cells}), links AS (
    SELECT DISTINCT a.routeid AS here, b.routeid AS there
    FROM served a JOIN served b USING (cell_y, cell_x)
    WHERE a.routeid <> b.routeid
), reached(from_routeid, to_routeid, transfers) USING KEY (from_routeid, to_routeid) AS (
    SELECT here, there, 1 FROM links
    UNION ALL
    SELECT DISTINCT r.from_routeid, there, r.transfers + 1
    FROM reached r
    JOIN links ON here = r.to_routeid AND there <> r.from_routeid
    ANTI JOIN recurring.reached k ON k.from_routeid = r.from_routeid AND k.to_routeid = there
)
SELECT * FROM reached
