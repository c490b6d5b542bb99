WITH deciding AS (
    SELECT *
    FROM (${logged_changes})
    WHERE committed_at <= TIMESTAMP '2024-03-06 12:00:00'
    QUALIFY log_pos = max(log_pos) OVER (PARTITION BY record_id)
)
SELECT * FROM bus_status ANTI JOIN deciding USING (record_id)
UNION ALL
SELECT record_id, after_row.* FROM deciding WHERE after_row IS NOT NULL
