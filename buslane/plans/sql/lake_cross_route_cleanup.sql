WITH upserts AS (${upserts}), lake AS (
    SELECT routeid, record_id FROM bus_status_backup UNION SELECT routeid, record_id FROM upserts
), true_routes AS (
    SELECT record_id, routeid AS kept_routeid
    FROM upserts
    QUALIFY row_number() OVER (
        PARTITION BY record_id
        ORDER BY ts_ms DESC NULLS LAST, batch_no DESC, msg_offset DESC, msg_partition DESC) = 1
)
SELECT routeid, record_id, kept_routeid, count(*) OVER (PARTITION BY record_id) AS copies
FROM lake JOIN true_routes USING (record_id)
QUALIFY routeid <> kept_routeid
