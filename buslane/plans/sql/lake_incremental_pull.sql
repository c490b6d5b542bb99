WITH upserts AS (
    SELECT *, dense_rank() OVER (ORDER BY batch_no DESC) <= 2 AS unread FROM (${upserts})
)
SELECT record_id, id, routeid, directionid, predictable, secssincereport, kph, heading, lat, lon,
       leadingvehicleid, event_time,
       batch_no, bool_and(unread) OVER (PARTITION BY routeid, record_id) AS is_new
FROM upserts
QUALIFY unread AND row_number() OVER (
    PARTITION BY routeid, record_id
    ORDER BY batch_no DESC, event_time DESC, msg_offset DESC, msg_partition DESC) = 1
