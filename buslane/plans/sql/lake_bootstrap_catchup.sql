SELECT * FROM (${backfilled_rows})
