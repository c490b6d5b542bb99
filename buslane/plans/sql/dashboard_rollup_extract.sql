SELECT grain,
       CASE WHEN grain LIKE '%date%' THEN event_time::DATE END AS service_date,
       CASE WHEN grain LIKE '%route%' THEN routeid END AS routeid,
       CASE WHEN grain LIKE '%direction%' THEN directionid END AS directionid,
       count(*) AS reports, count(DISTINCT id) AS vehicles, avg(kph) AS mean_kph,
       avg(predictable::INT) AS predictable_share
FROM bus_status,
     unnest(['total', 'date', 'route', 'route_date', 'route_date_direction']) AS grains(grain)
GROUP BY 1, 2, 3, 4
