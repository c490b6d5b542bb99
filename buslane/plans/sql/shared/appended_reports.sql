-- The acceptable feed elements with the keys and times that intake gives them.
SELECT poll_id, pos,
       (SELECT coalesce(max(record_id), 0) FROM bus_status)
           + row_number() OVER (ORDER BY polled_at, poll_id, pos) AS record_id,
       id, routeid, directionid, predictable, secssincereport, kph, heading, lat, lon,
       leadingvehicleid, date_trunc('second', polled_at) AS event_time
FROM (${feed_elements})
WHERE bad_fields = ''
