WITH buckets AS (
    SELECT routeid, time_bucket(INTERVAL 10 MINUTE, event_time) AS bucket_start,
           count(*) AS reports, sum(kph) / count(*) AS mean_kph
    FROM bus_status
    WHERE event_time IS NOT NULL AND kph BETWEEN 0 AND 120
    GROUP BY ALL
    HAVING count(*) >= 10
), centred AS (
    SELECT *, median(mean_kph) OVER (PARTITION BY routeid) AS median_kph FROM buckets
)
SELECT *, median(abs(mean_kph - median_kph)) OVER (PARTITION BY routeid) AS mad_kph
FROM centred
QUALIFY mad_kph > 0 AND median_kph - mean_kph > 3 * mad_kph
