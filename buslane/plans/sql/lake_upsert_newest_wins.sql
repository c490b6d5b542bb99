SELECT record_id, id, routeid, directionid, predictable, secssincereport, kph, heading, lat, lon,
       leadingvehicleid, event_time
FROM (${upserts})
QUALIFY row_number() OVER (
    PARTITION BY routeid, record_id
    ORDER BY event_time DESC, batch_no DESC, msg_offset DESC, msg_partition DESC) = 1
