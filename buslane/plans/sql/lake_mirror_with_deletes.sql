WITH deciding AS (
    SELECT *, if(kind = 'delete', before_id, record_id) AS record
    FROM (${messages})
    WHERE kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (
        PARTITION BY record
        ORDER BY ts_ms DESC NULLS LAST, batch_no DESC, msg_offset DESC, msg_partition DESC) = 1
)
SELECT record_id, id, routeid, directionid, predictable, secssincereport, kph, heading, lat, lon,
       leadingvehicleid, event_time
FROM deciding
WHERE kind = 'upsert'
UNION ALL
SELECT * REPLACE (predictable::INT AS predictable, epoch_ms(event_time) AS event_time)
FROM bus_status_backup
WHERE record_id NOT IN (SELECT record FROM deciding)
