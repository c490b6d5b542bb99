SELECT routeid, polled_at::DATE AS service_date, count(*) AS reports,
       count(DISTINCT id) AS vehicles, avg(kph) AS mean_kph, max(kph) AS max_kph
FROM (${feed_elements})
WHERE bad_fields = ''
GROUP BY ALL
