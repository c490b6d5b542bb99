SELECT topic, msg_partition, msg_offset, msg_time, octet_length(msg_value) AS value_bytes,
       count(*) OVER same_key - 1 AS superseded
FROM (SELECT DISTINCT * FROM change_topic WHERE msg_key IS NOT NULL)
WINDOW same_key AS (PARTITION BY topic, msg_partition, msg_key)
QUALIFY msg_offset = max(msg_offset) OVER same_key AND msg_value IS NOT NULL
