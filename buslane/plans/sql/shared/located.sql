-- Reports with a valid position, their map cell and their time in seconds.
SELECT *, floor(lat * 200)::INT AS cell_y, floor(lon * 200)::INT AS cell_x,
       epoch(event_time)::BIGINT AS t
FROM bus_status
WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0)
