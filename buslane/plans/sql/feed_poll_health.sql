WITH polls AS (
    SELECT *, json_array_length(listing)::BIGINT AS size,
           epoch_ms(date_trunc('millisecond', polled_at)) AS at_ms,
           at_ms - lag(at_ms) OVER (
               PARTITION BY url, listing IS NULL ORDER BY polled_at, poll_id) AS gap_ms
    FROM (${answers})
)
SELECT url, date_trunc('hour', polled_at) AS hour_start, count(*) AS polls,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed,
       count(*) FILTER (http_status = 200 AND listing IS NULL) AS malformed,
       count(*) FILTER (size = 0) AS empty_polls,
       coalesce(sum(size), 0)::BIGINT AS elements,
       max(gap_ms) FILTER (listing IS NOT NULL) AS longest_gap_ms
FROM polls
GROUP BY ALL
