WITH upserts AS (${upserts}), marks AS (
    SELECT batch_no,
           (SELECT max(event_time) FROM upserts earlier WHERE earlier.batch_no < batches.batch_no)
               AS high_mark
    FROM (SELECT DISTINCT batch_no FROM upserts) batches
)
SELECT batch_no, limit_s, high_mark, count(*) AS upserts,
       count(*) FILTER (event_time < high_mark - 1000 * limit_s) AS late_upserts
FROM upserts JOIN marks USING (batch_no), unnest([0, 60, 600, 3600, 86400]) AS limits(limit_s)
GROUP BY ALL
