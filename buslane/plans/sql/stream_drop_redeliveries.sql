SELECT msg_partition, msg_offset, batch_no, msg_time, octet_length(msg_value) AS value_bytes
FROM change_topic
WHERE topic = 'dbserver1.demo.bus_status' AND msg_value IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY msg_key, msg_value ORDER BY batch_no, msg_offset, msg_partition) = 1
