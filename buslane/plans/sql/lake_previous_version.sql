WITH upserts AS (${upserts})
SELECT record_id, id, routeid, directionid, predictable, secssincereport, kph, heading, lat, lon,
       leadingvehicleid, event_time
FROM upserts
WHERE batch_no < (SELECT max(batch_no) FROM upserts)
QUALIFY row_number() OVER (
    PARTITION BY routeid, record_id
    ORDER BY batch_no DESC, event_time DESC, msg_offset DESC, msg_partition DESC) = 1
