WITH changes AS (
    SELECT *, coalesce(log_pos <= max(log_pos) FILTER (
        committed_at <= TIMESTAMP '2024-03-06 12:00:00') OVER (), false) AS in_snapshot
    FROM (${logged_changes})
), deciding AS (
    SELECT * FROM changes WHERE in_snapshot
    QUALIFY log_pos = max(log_pos) OVER (PARTITION BY record_id)
), messages AS (
    SELECT 'r' AS op, * FROM bus_status ANTI JOIN deciding USING (record_id)
    UNION ALL BY NAME
    SELECT 'r' AS op, record_id, after_row.* FROM deciding WHERE after_row IS NOT NULL
    UNION ALL BY NAME
    SELECT log_pos, op, record_id, after_row.* FROM changes WHERE NOT in_snapshot
    UNION ALL BY NAME
    SELECT log_pos, record_id FROM changes WHERE NOT in_snapshot AND op = 'd'
)
SELECT record_id,
       row_number() OVER (PARTITION BY record_id ORDER BY log_pos NULLS FIRST, op IS NULL)::INT AS seq,
       log_pos, op, id, routeid, directionid, predictable::INT AS predictable, secssincereport, kph,
       heading, lat, lon, leadingvehicleid, epoch_ms(event_time) AS event_time
FROM messages
