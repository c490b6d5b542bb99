WITH written AS (
    SELECT dense_rank() OVER (ORDER BY batch_no)::INT AS written_in,
           record_id, id, routeid, kph, event_time, msg_offset, msg_partition
    FROM (${upserts})
    UNION ALL
    SELECT 0, record_id, id, routeid, kph, epoch_ms(event_time), NULL, NULL FROM bus_status_backup
), stored AS (
    SELECT *
    FROM (SELECT DISTINCT written_in AS commit_no FROM written) JOIN written ON written_in <= commit_no
    QUALIFY row_number() OVER (
        PARTITION BY commit_no, routeid, record_id
        ORDER BY written_in DESC, event_time DESC, msg_offset DESC, msg_partition DESC) = 1
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY commit_no, id
        ORDER BY event_time DESC NULLS LAST, record_id DESC, routeid DESC) = 1 AS is_latest
    FROM stored
)
SELECT commit_no, routeid, count(*) AS reports, count(DISTINCT id) AS vehicles,
       avg(kph) AS mean_kph, max(kph) AS max_kph, epoch_ms(max(event_time))::DATE AS last_date,
       count(id) FILTER (is_latest) AS live_vehicles
FROM ranked
GROUP BY ALL
