-- The lake after the backup and then the whole topic.
WITH loaded AS (${loaded_rows})
SELECT record_id, id, routeid, directionid, predictable, secssincereport, kph, heading, lat, lon,
       leadingvehicleid, event_time
FROM loaded
UNION ALL
SELECT * REPLACE (predictable::INT AS predictable, epoch_ms(event_time) AS event_time)
FROM bus_status_backup ANTI JOIN loaded USING (routeid, record_id)
