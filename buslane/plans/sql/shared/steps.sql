-- Each located report with the seconds and metres from its vehicle's previous one.
SELECT *, t - p.t AS seconds,
       2 * 6371000 * asin(sqrt(
           pow(sin(radians(lat - p.lat) / 2), 2)
           + cos(radians(p.lat)) * cos(radians(lat)) * pow(sin(radians(lon - p.lon) / 2), 2)))
           AS metres
FROM (
    SELECT *, lag(struct_pack(t, lat, lon)) OVER (PARTITION BY id ORDER BY t, record_id) AS p
    FROM (${located})
    WHERE t IS NOT NULL
)
