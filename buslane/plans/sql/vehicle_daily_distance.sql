SELECT id, event_time::DATE AS service_date, count(*) AS legs, sum(metres) AS distance_m,
       sum(seconds)::BIGINT AS tracked_s
FROM (${steps})
WHERE seconds BETWEEN 1 AND 300 AND 3.6 * metres / seconds <= 150
GROUP BY ALL
