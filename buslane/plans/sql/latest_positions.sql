SELECT *
FROM bus_status
QUALIFY row_number() OVER (PARTITION BY id ORDER BY event_time DESC NULLS LAST, record_id DESC) = 1
