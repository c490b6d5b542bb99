WITH trips AS (
    SELECT id, trip_no, routeid, directionid, epoch(min(event_time))::BIGINT AS began,
           epoch(max(event_time))::BIGINT AS ended
    FROM (${trip_reports})
    GROUP BY ALL
), complete AS (
    SELECT routeid, directionid, ended - began AS seconds
    FROM trips
    WINDOW day AS (PARTITION BY id ORDER BY trip_no)
    QUALIFY lag(routeid) OVER day = routeid AND began - lag(ended) OVER day <= 600
        AND lead(routeid) OVER day = routeid AND lead(began) OVER day - ended <= 600
)
SELECT routeid, directionid, count(*) AS trips, avg(seconds) AS mean_s,
       quantile_cont(seconds, 0.5) AS p50_s, quantile_cont(seconds, 0.9) AS p90_s,
       max(seconds) AS max_s
FROM complete
GROUP BY ALL
