SELECT member.key AS field_name,
       CASE WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN member.type = 'VARCHAR' THEN 'string'
            ELSE lower(member.type) END AS json_type,
       count(DISTINCT (msg_partition, msg_offset)) AS messages,
       min(batch_no) AS first_batch, max(batch_no) AS last_batch,
       member.key IN ('record_id', 'id', 'routeId', 'directionId', 'predictable', 'secsSinceReport',
                      'kph', 'heading', 'lat', 'lon', 'leadingVehicleId', 'event_time') AS declared
FROM (SELECT * FROM (${messages}) WHERE json_type(image) = 'OBJECT'), json_each(image) AS member
GROUP BY ALL
