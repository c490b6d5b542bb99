SELECT DISTINCT id, date_trunc('second', polled_at) - to_seconds(secssincereport) AS fix_time,
       lat, lon
FROM (${feed_elements})
WHERE id IS NOT NULL AND secssincereport IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
