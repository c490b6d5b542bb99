WITH snapshot AS (
    SELECT record_id,
           struct_pack(id, routeid, directionid, predictable, secssincereport, kph, heading,
                       lat, lon, leadingvehicleid, event_time) AS image
    FROM bus_status
), linked AS (
    SELECT *, lag(log_pos) OVER life AS previous_log_pos,
           CASE WHEN row_number() OVER life = 1 THEN image ELSE lag(after_row) OVER life END
               AS expected
    FROM (${logged_changes}) LEFT JOIN snapshot USING (record_id)
    WINDOW life AS (PARTITION BY record_id ORDER BY log_pos)
)
SELECT log_pos, record_id, op, previous_log_pos,
       CASE WHEN expected IS NULL THEN 'unknown_record'
            WHEN before_row IS NULL THEN 'already_present'
            ELSE 'image_mismatch' END AS problem
FROM linked
WHERE before_row IS DISTINCT FROM expected
