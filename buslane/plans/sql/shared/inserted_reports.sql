-- The distinct reports that insert messages carry.
SELECT DISTINCT
       record_id, id, routeid, directionid, predictable, secssincereport, kph, heading, lat, lon,
       leadingvehicleid, event_time
FROM (${upserts})
WHERE op = 'c'
