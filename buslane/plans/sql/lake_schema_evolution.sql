SELECT record_id, id, routeid, directionid, predictable, secssincereport, kph, heading, lat, lon,
       leadingvehicleid, event_time,
       CASE WHEN json_type(image, '$.occupancy') LIKE '%BIGINT'
            THEN try_cast(image ->> '$.occupancy' AS INT) END AS occupancy
FROM (${messages})
WHERE kind = 'upsert'
QUALIFY row_number() OVER (
    PARTITION BY routeid, record_id
    ORDER BY batch_no DESC, event_time DESC, msg_offset DESC, msg_partition DESC) = 1
