SELECT routeid, count(*) AS row_count, sum(kph)::BIGINT AS kph_sum,
       max(event_time) AS max_event_time, commits
FROM (${loaded_rows})
JOIN (SELECT routeid, count(DISTINCT batch_no) AS commits FROM (${upserts}) GROUP BY ALL)
    USING (routeid)
GROUP BY ALL
