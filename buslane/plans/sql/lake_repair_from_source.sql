SELECT * REPLACE (predictable::INT AS predictable, epoch_ms(event_time) AS event_time)
FROM bus_status
