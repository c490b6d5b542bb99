WITH moments AS (
    SELECT DISTINCT routeid, event_time::DATE AS service_date, id, epoch(event_time)::BIGINT AS t
    FROM bus_status
    WHERE event_time IS NOT NULL
), flagged AS (
    SELECT *, if(t - lag(t) OVER (PARTITION BY routeid, service_date, id ORDER BY t) <= 600, 0, 1)
               AS opens
    FROM moments
), spells AS (
    SELECT routeid, service_date, id, spell, min(t) AS began, max(t) AS ended
    FROM (
        SELECT *, sum(opens) OVER (PARTITION BY routeid, service_date, id ORDER BY t) AS spell
        FROM flagged
    )
    GROUP BY ALL
), covered AS (
    SELECT routeid, service_date, s.id, s.began, s.ended, count(*) AS running
    FROM spells s JOIN spells o USING (routeid, service_date)
    WHERE s.began BETWEEN o.began AND o.ended
    GROUP BY ALL
)
SELECT routeid, service_date, count(DISTINCT id) AS vehicles,
       sum(ended - began)::BIGINT AS service_s, max(running) AS peak_vehicles,
       epoch_ms(1000 * first(began ORDER BY running DESC, began)) AS peak_time
FROM covered
GROUP BY ALL
