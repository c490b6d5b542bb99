SELECT batch_no,
       record_id, id, routeid, directionid, predictable, secssincereport, kph, heading, lat, lon,
       leadingvehicleid, event_time,
       msg_offset, count(*) OVER (PARTITION BY batch_no, routeid, record_id) AS candidates
FROM (${upserts})
QUALIFY row_number() OVER (
    PARTITION BY batch_no, routeid, record_id
    ORDER BY event_time DESC, msg_offset DESC, msg_partition DESC) = 1
