SELECT coalesce(b.record_id, a.record_id) AS record_id,
       CASE WHEN b.record_id IS NULL THEN 'c' WHEN a.record_id IS NULL THEN 'd' ELSE 'u' END AS op,
       b.id AS before_id,
       b.routeid AS before_routeid,
       b.directionid AS before_directionid,
       b.predictable AS before_predictable,
       b.secssincereport AS before_secssincereport,
       b.kph AS before_kph,
       b.heading AS before_heading,
       b.lat AS before_lat,
       b.lon AS before_lon,
       b.leadingvehicleid AS before_leadingvehicleid,
       b.event_time AS before_event_time,
       a.id AS after_id,
       a.routeid AS after_routeid,
       a.directionid AS after_directionid,
       a.predictable AS after_predictable,
       a.secssincereport AS after_secssincereport,
       a.kph AS after_kph,
       a.heading AS after_heading,
       a.lat AS after_lat,
       a.lon AS after_lon,
       a.leadingvehicleid AS after_leadingvehicleid,
       a.event_time AS after_event_time
FROM bus_status_backup b FULL JOIN bus_status a ON b.record_id = a.record_id
WHERE b IS DISTINCT FROM a
