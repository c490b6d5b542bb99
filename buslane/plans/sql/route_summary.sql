SELECT routeid, count(*) AS reports, count(DISTINCT id) AS vehicles, avg(kph) AS mean_kph,
       max(kph) AS max_kph
FROM bus_status
GROUP BY ALL
