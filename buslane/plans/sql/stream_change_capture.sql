SELECT DISTINCT log_pos, tombstone, 'dbserver1.demo.' || table_name AS topic,
       '{"payload":{"record_id":' || record_id || '}}' AS msg_key,
       if(tombstone, NULL, op) AS op, if(tombstone, NULL, epoch_ms(committed_at)) AS ts_ms
FROM binlog_rows, unnest([false, true]) AS kinds(tombstone)
WHERE db_name = 'demo' AND (binlog_rows.op = 'd' OR NOT tombstone)
