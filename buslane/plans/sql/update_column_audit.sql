WITH cells AS (
    SELECT db_name, table_name, column_name,
           to_json(before_row) ->> column_name AS was, to_json(after_row) ->> column_name AS now
    FROM (SELECT DISTINCT * FROM binlog_rows),
         unnest(json_keys(to_json(after_row))) AS _(column_name)
    WHERE op = 'u' AND before_row IS NOT NULL AND after_row IS NOT NULL
)
SELECT db_name, table_name, column_name, count(*) AS updates,
       count(*) FILTER (was IS DISTINCT FROM now) AS changed,
       count(*) FILTER (was IS NOT NULL AND now IS NULL) AS set_to_null,
       count(*) FILTER (was IS NULL AND now IS NOT NULL) AS set_from_null
FROM cells
GROUP BY ALL
