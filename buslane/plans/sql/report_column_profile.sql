WITH cells AS (
    SELECT event_time::DATE AS service_date, unnest([
        ('record_id', record_id::VARCHAR, record_id::DOUBLE),
        ('id', id::VARCHAR, id::DOUBLE),
        ('routeid', routeid::VARCHAR, routeid::DOUBLE),
        ('directionid', directionid::VARCHAR, length(directionid)::DOUBLE),
        ('predictable', predictable::VARCHAR, predictable::INT::DOUBLE),
        ('secssincereport', secssincereport::VARCHAR, secssincereport::DOUBLE),
        ('kph', kph::VARCHAR, kph::DOUBLE),
        ('heading', heading::VARCHAR, heading::DOUBLE),
        ('lat', lat::VARCHAR, lat::DOUBLE),
        ('lon', lon::VARCHAR, lon::DOUBLE),
        ('leadingvehicleid', leadingvehicleid::VARCHAR, leadingvehicleid::DOUBLE),
        ('event_time', event_time::VARCHAR, epoch(event_time)::DOUBLE)
    ]) AS cell
    FROM bus_status
)
SELECT service_date, cell[1] AS column_name, count(*) AS row_count,
       count(*) - count(cell[2]) AS null_count, count(DISTINCT cell[2]) AS distinct_count,
       min(cell[3]) AS min_value, max(cell[3]) AS max_value
FROM cells
GROUP BY ALL
