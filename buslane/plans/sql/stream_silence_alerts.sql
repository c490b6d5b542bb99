WITH moments AS (
    SELECT id, event_time, lead(event_time) OVER (PARTITION BY id ORDER BY event_time) AS next_time,
           max(event_time) OVER () AS now
    FROM (SELECT DISTINCT id, event_time FROM (${inserted_reports}) WHERE id IS NOT NULL)
)
SELECT id, epoch_ms(event_time) AS silent_from, epoch_ms(next_time) AS resumed_at
FROM moments
WHERE coalesce(next_time, now) - event_time > 300000
