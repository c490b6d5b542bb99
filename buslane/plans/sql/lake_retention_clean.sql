WITH upserts AS (${upserts}), commits AS (
    SELECT batch_no AS commit_no, row_number() OVER (ORDER BY batch_no DESC) <= 2 AS retained
    FROM (SELECT DISTINCT batch_no FROM upserts)
), readable AS (
    SELECT commit_no, routeid, kph
    FROM commits JOIN upserts ON retained AND batch_no <= commit_no
    QUALIFY row_number() OVER (
        PARTITION BY commit_no, routeid, record_id
        ORDER BY batch_no DESC, event_time DESC, msg_offset DESC, msg_partition DESC) = 1
)
SELECT commit_no AS batch_no, retained, row_count, routes, kph_sum
FROM commits LEFT JOIN (
    SELECT commit_no, count(*) AS row_count, count(DISTINCT routeid) AS routes,
           sum(kph)::BIGINT AS kph_sum
    FROM readable
    GROUP BY ALL
) USING (commit_no)
