WITH entries AS (
    SELECT record_id, log_pos, committed_at, after_row FROM (${logged_changes})
    UNION ALL
    SELECT record_id, NULL, NULL,
           struct_pack(id, routeid, directionid, predictable, secssincereport, kph, heading,
                       lat, lon, leadingvehicleid, event_time)
    FROM bus_status
)
SELECT record_id, after_row.*, (count(after_row) OVER life)::INT AS version_no,
       committed_at AS valid_from, lead(committed_at) OVER life AS valid_to,
       lead(log_pos) OVER life IS NULL AS is_current
FROM entries
WINDOW life AS (PARTITION BY record_id ORDER BY log_pos NULLS FIRST)
QUALIFY after_row IS NOT NULL
