-- The distinct messages that may be written to a table.
SELECT DISTINCT batch_no, msg_offset, msg_partition, op, ts_ms,
       record_id, id, routeid, directionid, predictable, secssincereport, kph, heading, lat, lon,
       leadingvehicleid, event_time
FROM (${messages})
WHERE kind = 'upsert'
