WITH points AS (
    SELECT *
    FROM (${located})
    WHERE t IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY id, t)
), legs AS (
    SELECT *, lead(struct_pack(t, lat, lon)) OVER (PARTITION BY id ORDER BY t) AS next
    FROM points
), frames AS (
    SELECT *, floor(t / 60)::BIGINT * 60 + unnest(range(0, 420, 60)) AS frame FROM legs
)
SELECT id, epoch_ms(1000 * frame) AS frame_time, routeid,
       if(frame = t, lat, lat + (next.lat - lat) * (frame - t) / (next.t - t)) AS lat,
       if(frame = t, lon, lon + (next.lon - lon) * (frame - t) / (next.t - t)) AS lon,
       frame <> t AS interpolated
FROM frames
WHERE frame = t OR (frame > t AND frame < next.t AND next.t - t <= 300)
