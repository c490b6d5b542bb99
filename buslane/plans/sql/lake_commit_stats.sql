WITH writes AS (
    SELECT *, min(batch_no) OVER (PARTITION BY routeid, record_id) AS first_batch
    FROM (${upserts})
), commits AS (
    SELECT batch_no, routeid, count(*) AS messages,
           count(DISTINCT record_id) FILTER (batch_no = first_batch) AS inserted,
           count(DISTINCT record_id) FILTER (batch_no > first_batch) AS updated
    FROM writes
    GROUP BY ALL
)
SELECT *, sum(inserted) OVER (PARTITION BY routeid ORDER BY batch_no)::BIGINT AS rows_after
FROM commits
