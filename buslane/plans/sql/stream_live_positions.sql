SELECT record_id, id, routeid, directionid, predictable, secssincereport, kph, heading, lat, lon,
       leadingvehicleid, event_time
FROM (${upserts})
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY event_time DESC, record_id DESC,
             batch_no DESC, msg_offset DESC, msg_partition DESC) = 1
