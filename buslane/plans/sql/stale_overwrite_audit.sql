SELECT batch_no, routeid, record_id, lag(batch_no) OVER writes AS previous_batch_no,
       lag(max(event_time)) OVER writes AS old_event_time, max(event_time) AS new_event_time
FROM (${upserts})
GROUP BY batch_no, routeid, record_id
WINDOW writes AS (PARTITION BY routeid, record_id ORDER BY batch_no)
QUALIFY new_event_time < old_event_time
