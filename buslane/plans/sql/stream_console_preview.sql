SELECT record_id, id, routeid, directionid, predictable, secssincereport, kph, heading, lat, lon,
       leadingvehicleid, event_time
FROM (${messages})
