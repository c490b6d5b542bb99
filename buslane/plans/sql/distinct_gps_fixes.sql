SELECT min(record_id) AS record_id, id, event_time - to_seconds(secssincereport) AS fix_time,
       lat, lon, arg_min(routeid, record_id) AS routeid, arg_min(kph, record_id) AS kph,
       count(*) AS reports, max(event_time) AS last_seen
FROM bus_status
WHERE event_time IS NOT NULL
GROUP BY ALL
