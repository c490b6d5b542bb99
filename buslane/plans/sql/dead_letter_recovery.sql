WITH rejected AS (
    SELECT DISTINCT msg_partition, msg_offset, try(decode(msg_value)) AS text
    FROM (${messages})
    WHERE kind = 'invalid'
), payloads AS (
    SELECT msg_partition, msg_offset, CASE WHEN json_valid(text) THEN text::JSON END AS document,
           CASE WHEN json_exists(document, '$.payload') THEN document -> '$.payload'
                ELSE document END AS payload,
           payload ->> '$.op' AS op, payload -> '$.after' AS image
    FROM rejected
), fields(name, type) AS (
    VALUES ('record_id', 'bigint'), ('id', 'bigint'), ('routeId', 'bigint'),
           ('directionId', 'string'), ('predictable', 'int'), ('secsSinceReport', 'int'),
           ('kph', 'int'), ('heading', 'int'), ('lat', 'double'), ('lon', 'double'),
           ('leadingVehicleId', 'bigint'), ('event_time', 'bigint')
), members AS (
    SELECT *, [key FOR key IN json_keys(image)
               IF lower(key) = lower(name) AND strlen(key) = strlen(name)] AS alike,
           CASE WHEN list_contains(alike, name) THEN name WHEN len(alike) = 1 THEN alike[1] END
               AS member
    FROM payloads, fields
    WHERE op IN ('c', 'r', 'u')
), mended AS (
    SELECT *,
           CASE WHEN name = 'predictable' AND json_type(image -> member) = 'BOOLEAN'
                THEN ((image ->> member) = 'true')::INT::VARCHAR ELSE image ->> member END AS value,
           CASE type
               WHEN 'string' THEN true
               WHEN 'double'
                   THEN regexp_full_match(value, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?')
               ELSE regexp_full_match(value, '-?(0|[1-9][0-9]*)')
                    AND if(type = 'int', try_cast(value AS INT), try_cast(value AS BIGINT))
                        IS NOT NULL
           END AS fits
    FROM members
)
SELECT msg_partition, msg_offset, op,
       try_cast(max(value) FILTER (name = 'record_id') AS BIGINT) AS record_id,
       try_cast(max(value) FILTER (name = 'id') AS BIGINT) AS id,
       try_cast(max(value) FILTER (name = 'routeId') AS BIGINT) AS routeid,
       try_cast(max(value) FILTER (name = 'directionId') AS VARCHAR) AS directionid,
       try_cast(max(value) FILTER (name = 'predictable') AS INT) AS predictable,
       try_cast(max(value) FILTER (name = 'secsSinceReport') AS INT) AS secssincereport,
       try_cast(max(value) FILTER (name = 'kph') AS INT) AS kph,
       try_cast(max(value) FILTER (name = 'heading') AS INT) AS heading,
       try_cast(max(value) FILTER (name = 'lat') AS DOUBLE) AS lat,
       try_cast(max(value) FILTER (name = 'lon') AS DOUBLE) AS lon,
       try_cast(max(value) FILTER (name = 'leadingVehicleId') AS BIGINT) AS leadingvehicleid,
       try_cast(max(value) FILTER (name = 'event_time') AS BIGINT) AS event_time
FROM mended
WHERE value IS NOT NULL
GROUP BY msg_partition, msg_offset, op
HAVING bool_and(fits) AND record_id IS NOT NULL AND routeid IS NOT NULL AND event_time IS NOT NULL
