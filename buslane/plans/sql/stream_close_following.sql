WITH reports AS (
    SELECT *
    FROM (${inserted_reports})
    WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0)
)
SELECT f.record_id, f.id, f.routeid, l.record_id AS leader_record_id, l.id AS leader_id,
       2 * 6371000 * asin(sqrt(
           pow(sin(radians(l.lat - f.lat) / 2), 2)
           + cos(radians(f.lat)) * cos(radians(l.lat)) * pow(sin(radians(l.lon - f.lon) / 2), 2)))
           AS distance_m
FROM reports f JOIN reports l ON l.id = f.leadingvehicleid AND l.id <> f.id
WHERE abs(f.event_time - l.event_time) <= 15000 AND distance_m <= 200
