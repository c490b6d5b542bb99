WITH track AS (SELECT * FROM (${located}) WHERE t IS NOT NULL)
SELECT f.record_id, f.id, f.leadingvehicleid, l.record_id AS leader_record_id,
       f.t - l.t AS leader_age_s,
       2 * 6371000 * asin(sqrt(
           pow(sin(radians(l.lat - f.lat) / 2), 2)
           + cos(radians(f.lat)) * cos(radians(l.lat)) * pow(sin(radians(l.lon - f.lon) / 2), 2)))
           AS distance_m
FROM track f LEFT JOIN track l ON l.id = f.leadingvehicleid AND l.t BETWEEN f.t - 120 AND f.t
WHERE f.leadingvehicleid <> f.id
QUALIFY row_number() OVER (PARTITION BY f.record_id ORDER BY l.t DESC, l.record_id DESC) = 1
