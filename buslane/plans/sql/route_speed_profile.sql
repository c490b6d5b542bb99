SELECT routeid, isodow(event_time) >= 6 AS weekend, hour(event_time)::INT AS hour_of_day,
       count(*) AS reports, avg((kph = 0)::INT) AS stopped_share,
       quantile_cont(kph, 0.25) AS p25_kph, quantile_cont(kph, 0.5) AS p50_kph,
       quantile_cont(kph, 0.75) AS p75_kph
FROM bus_status
WHERE event_time IS NOT NULL AND kph BETWEEN 0 AND 120
GROUP BY ALL
