WITH lake AS (${backfilled_rows}), source AS (
    SELECT * REPLACE (predictable::INT AS predictable, epoch_ms(event_time) AS event_time)
    FROM bus_status
)
SELECT coalesce(l.routeid, s.routeid) AS routeid, coalesce(l.record_id, s.record_id) AS record_id,
       CASE WHEN l.record_id IS NULL THEN 'missing' WHEN s.record_id IS NULL THEN 'extra'
            ELSE 'different' END AS problem,
       CASE WHEN problem = 'different' THEN concat_ws(',',
           if(l.id IS DISTINCT FROM s.id, 'id', NULL),
           if(l.directionid IS DISTINCT FROM s.directionid, 'directionid', NULL),
           if(l.predictable IS DISTINCT FROM s.predictable, 'predictable', NULL),
           if(l.secssincereport IS DISTINCT FROM s.secssincereport, 'secssincereport', NULL),
           if(l.kph IS DISTINCT FROM s.kph, 'kph', NULL),
           if(l.heading IS DISTINCT FROM s.heading, 'heading', NULL),
           if(l.lat IS DISTINCT FROM s.lat, 'lat', NULL),
           if(l.lon IS DISTINCT FROM s.lon, 'lon', NULL),
           if(l.leadingvehicleid IS DISTINCT FROM s.leadingvehicleid, 'leadingvehicleid', NULL),
           if(l.event_time IS DISTINCT FROM s.event_time, 'event_time', NULL)
       ) END AS differing_columns
FROM lake l FULL JOIN source s ON l.routeid = s.routeid AND l.record_id = s.record_id
WHERE l IS DISTINCT FROM s
