-- Each element of a good answer with its typed fields and the names of those at fault.
WITH elements AS (
    SELECT poll_id, polled_at, unnest(listing -> '$[*]') AS element,
           unnest(range(json_array_length(listing)::INT))::INT AS pos
    FROM (${answers})
), fields AS (
    SELECT *,
           CASE WHEN regexp_full_match(element ->> '$.id', '-?[0-9]+')
                THEN try_cast(element ->> '$.id' AS BIGINT) END AS id,
           CASE WHEN regexp_full_match(element ->> '$.routeId', '-?[0-9]+')
                THEN try_cast(element ->> '$.routeId' AS BIGINT) END AS routeid,
           CASE WHEN length(element ->> '$.directionId') <= 40
                THEN element ->> '$.directionId' END AS directionid,
           CASE WHEN regexp_full_match(element ->> '$.predictable', 'true|false')
                THEN try_cast(element ->> '$.predictable' AS BOOLEAN) END AS predictable,
           CASE WHEN regexp_full_match(element ->> '$.secsSinceReport', '-?[0-9]+')
                THEN try_cast(element ->> '$.secsSinceReport' AS INT) END AS secssincereport,
           CASE WHEN regexp_full_match(element ->> '$.kph', '-?[0-9]+')
                THEN try_cast(element ->> '$.kph' AS INT) END AS kph,
           CASE WHEN regexp_full_match(element ->> '$.heading', '-?[0-9]+')
                THEN try_cast(element ->> '$.heading' AS INT) END AS heading,
           CASE WHEN regexp_full_match(element ->> '$.lat', '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
                THEN try_cast(element ->> '$.lat' AS DOUBLE) END AS lat,
           CASE WHEN regexp_full_match(element ->> '$.lon', '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
                THEN try_cast(element ->> '$.lon' AS DOUBLE) END AS lon,
           CASE WHEN regexp_full_match(element ->> '$.leadingVehicleId', '-?[0-9]+')
                THEN try_cast(element ->> '$.leadingVehicleId' AS BIGINT) END AS leadingvehicleid
    FROM elements
)
SELECT *,
       concat_ws(',',
           CASE WHEN id IS NULL THEN 'id' END,
           CASE WHEN routeid IS NULL THEN 'routeId' END,
           CASE WHEN directionid IS NULL AND (element ->> '$.directionId') IS NOT NULL
                THEN 'directionId' END,
           CASE WHEN predictable IS NULL AND (element ->> '$.predictable') IS NOT NULL
                THEN 'predictable' END,
           CASE WHEN secssincereport IS NULL THEN 'secsSinceReport' END,
           CASE WHEN kph IS NULL THEN 'kph' END,
           CASE WHEN heading IS NULL AND (element ->> '$.heading') IS NOT NULL
                THEN 'heading' END,
           CASE WHEN lat IS NULL THEN 'lat' END,
           CASE WHEN lon IS NULL THEN 'lon' END,
           CASE WHEN leadingvehicleid IS NULL AND (element ->> '$.leadingVehicleId') IS NOT NULL
                THEN 'leadingVehicleId' END) AS bad_fields
FROM fields
