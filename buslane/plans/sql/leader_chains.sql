WITH RECURSIVE present AS (
    SELECT date_trunc('minute', event_time) AS minute_start, id, leadingvehicleid
    FROM bus_status
    WHERE event_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY minute_start, id ORDER BY event_time DESC, record_id DESC) = 1
), convoys AS (
    SELECT p.minute_start, p.id, p.id AS head_id, 0 AS depth
    FROM present p
    ANTI JOIN present l ON l.minute_start = p.minute_start AND l.id = p.leadingvehicleid
    UNION ALL
    SELECT p.minute_start, p.id, c.head_id, c.depth + 1
    FROM convoys c JOIN present p ON p.minute_start = c.minute_start AND p.leadingvehicleid = c.id
)
SELECT minute_start, id, head_id, depth,
       nullif(count(head_id) OVER (PARTITION BY minute_start, head_id), 0) AS convoy_size
FROM present LEFT JOIN convoys USING (minute_start, id)
