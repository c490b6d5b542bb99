SELECT DISTINCT msg_partition, msg_offset, batch_no, kind,
       CASE kind WHEN 'upsert' THEN record_id WHEN 'delete' THEN before_id END AS record_id
FROM (${messages})
