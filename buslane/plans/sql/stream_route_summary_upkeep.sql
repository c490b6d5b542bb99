WITH deciding AS (
    SELECT * FROM (${logged_changes}) QUALIFY log_pos = max(log_pos) OVER (PARTITION BY record_id)
), records AS (
    SELECT routeid, id, kph FROM bus_status ANTI JOIN deciding USING (record_id)
    UNION ALL
    SELECT after_row.routeid, after_row.id, after_row.kph FROM deciding WHERE after_row IS NOT NULL
)
SELECT routeid, count(*) AS reports, count(DISTINCT id) AS vehicles, avg(kph) AS mean_kph,
       max(kph) AS max_kph
FROM records
GROUP BY ALL
