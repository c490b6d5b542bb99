-- The distinct log rows of the report table.
SELECT DISTINCT * FROM binlog_rows WHERE db_name = 'demo' AND table_name = 'bus_status'
