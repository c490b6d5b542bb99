WITH buses AS (
    SELECT date_trunc('minute', event_time) AS minute, id, routeid, directionid, lat, lon
    FROM (${located})
    WHERE t IS NOT NULL AND directionid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, minute ORDER BY t DESC, record_id DESC) = 1
), compared AS (
    SELECT routeid, directionid, minute, a.id,
           bool_or(a.id <> b.id AND 200 >= 2 * 6371000 * asin(sqrt(
               pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat))
                 * pow(sin(radians(b.lon - a.lon) / 2), 2))))
               AS bunched
    FROM buses a JOIN buses b USING (routeid, directionid, minute)
    GROUP BY ALL
)
SELECT routeid, directionid, date_trunc('hour', minute) AS hour_start, count(*) AS vehicle_minutes,
       count(*) FILTER (bunched) AS bunched_minutes,
       count(DISTINCT id) FILTER (bunched) AS bunched_vehicles
FROM compared
GROUP BY ALL
