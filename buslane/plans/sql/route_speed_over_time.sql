SELECT routeid, time_bucket(INTERVAL 5 MINUTE, event_time) AS bucket_start, count(*) AS reports,
       count(DISTINCT id) AS vehicles, avg(kph) AS mean_kph
FROM bus_status
WHERE event_time IS NOT NULL
GROUP BY ALL
