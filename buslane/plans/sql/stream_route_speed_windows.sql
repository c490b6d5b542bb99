SELECT routeid,
       time_bucket(INTERVAL 5 MINUTE, epoch_ms(event_time)) - to_minutes(back) AS window_start,
       count(*) AS reports, avg(kph) AS mean_kph, max(kph) AS max_kph
FROM (${inserted_reports}), unnest([0, 5, 10]) AS steps(back)
GROUP BY ALL
