SELECT id, trip_no, routeid, directionid, min(event_time) AS start_time,
       max(event_time) AS end_time, count(*) AS reports, avg(kph) AS mean_kph
FROM (${trip_reports})
GROUP BY ALL
