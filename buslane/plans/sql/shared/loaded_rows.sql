-- The winner of each key once the whole topic is loaded.
SELECT *
FROM (${upserts})
QUALIFY row_number() OVER (
    PARTITION BY routeid, record_id
    ORDER BY batch_no DESC, event_time DESC, msg_offset DESC, msg_partition DESC) = 1
