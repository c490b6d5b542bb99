-- The distinct polls, with the body of the good ones.
SELECT *, CASE WHEN http_status = 200 AND json_type(document) = 'ARRAY' THEN document END AS listing
FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS document FROM feed_polls)
