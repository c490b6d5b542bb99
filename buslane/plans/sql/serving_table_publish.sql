SELECT record_id, id, routeid, directionid, kph, predictable::INT AS predictable, secssincereport,
       heading, lat, lon, leadingvehicleid, event_time::DATE AS event_time
FROM bus_status
