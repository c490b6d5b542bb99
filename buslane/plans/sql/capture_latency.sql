SELECT date_trunc('hour', msg_time) AS hour_start, count(*) AS messages,
       quantile_cont(latency, 0.5) AS p50_ms, quantile_cont(latency, 0.95) AS p95_ms,
       quantile_cont(latency, 0.99) AS p99_ms, max(latency) AS max_ms,
       count(*) FILTER (latency > 60000) AS over_minute
FROM (
    SELECT DISTINCT msg_partition, msg_offset, msg_time,
           epoch_ms(date_trunc('millisecond', msg_time)) - ts_ms AS latency
    FROM (${messages})
    WHERE ts_ms IS NOT NULL
)
GROUP BY ALL
