SELECT record_id, id, event_time, kph_in,
       lead(kph_in) OVER (PARTITION BY id ORDER BY t, record_id) AS kph_out
FROM (SELECT *, 3.6 * metres / greatest(seconds, 1) AS kph_in FROM (${steps}))
QUALIFY kph_in > 150 AND kph_out > 150
