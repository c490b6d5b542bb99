-- Every landed message of the report topic, repeats included, with its decoded after image.
WITH texts AS (
    SELECT *, try(decode(msg_value)) AS text
    FROM change_topic
    WHERE topic = 'dbserver1.demo.bus_status'
), documents AS (
    SELECT *, CASE WHEN json_valid(text) THEN text END AS document,
           document -> '$.payload.after' AS image
    FROM texts
), fields AS (
    SELECT msg_partition, msg_offset, msg_time, batch_no, msg_value, image,
           document ->> '$.payload.op' AS op,
           CASE WHEN json_type(document, '$.payload.ts_ms') LIKE '%BIGINT'
                THEN try_cast(document ->> '$.payload.ts_ms' AS BIGINT) END AS ts_ms,
           CASE WHEN json_type(document, '$.payload.before.record_id') LIKE '%BIGINT'
                THEN try_cast(document ->> '$.payload.before.record_id' AS BIGINT) END AS before_id,
           CASE WHEN json_type(image, '$.record_id') LIKE '%BIGINT'
                THEN try_cast(image ->> '$.record_id' AS BIGINT) END AS record_id,
           CASE WHEN json_type(image, '$.id') LIKE '%BIGINT'
                THEN try_cast(image ->> '$.id' AS BIGINT) END AS id,
           CASE WHEN json_type(image, '$.routeId') LIKE '%BIGINT'
                THEN try_cast(image ->> '$.routeId' AS BIGINT) END AS routeid,
           image ->> '$.directionId' AS directionid,
           CASE WHEN json_type(image, '$.predictable') LIKE '%BIGINT'
                THEN try_cast(image ->> '$.predictable' AS INT) END AS predictable,
           CASE WHEN json_type(image, '$.secsSinceReport') LIKE '%BIGINT'
                THEN try_cast(image ->> '$.secsSinceReport' AS INT) END AS secssincereport,
           CASE WHEN json_type(image, '$.kph') LIKE '%BIGINT'
                THEN try_cast(image ->> '$.kph' AS INT) END AS kph,
           CASE WHEN json_type(image, '$.heading') LIKE '%BIGINT'
                THEN try_cast(image ->> '$.heading' AS INT) END AS heading,
           CASE WHEN json_type(image, '$.lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(image ->> '$.lat' AS DOUBLE) END AS lat,
           CASE WHEN json_type(image, '$.lon') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(image ->> '$.lon' AS DOUBLE) END AS lon,
           CASE WHEN json_type(image, '$.leadingVehicleId') LIKE '%BIGINT'
                THEN try_cast(image ->> '$.leadingVehicleId' AS BIGINT) END AS leadingvehicleid,
           CASE WHEN json_type(image, '$.event_time') LIKE '%BIGINT'
                THEN try_cast(image ->> '$.event_time' AS BIGINT) END AS event_time
    FROM documents
)
SELECT *,
       list_count(image ->> ['record_id', 'id', 'routeId', 'predictable', 'secsSinceReport', 'kph',
                             'heading', 'lat', 'lon', 'leadingVehicleId', 'event_time'])
           > list_count([record_id, id, routeid, predictable, secssincereport, kph,
                         heading, lat, lon, leadingvehicleid, event_time]) AS mistyped,
       CASE WHEN msg_value IS NULL THEN 'tombstone'
            WHEN op IN ('c', 'r', 'u') AND NOT mistyped AND record_id IS NOT NULL
                 AND routeid IS NOT NULL AND event_time IS NOT NULL THEN 'upsert'
            WHEN op = 'd' AND before_id IS NOT NULL THEN 'delete'
            ELSE 'invalid' END AS kind
FROM fields
