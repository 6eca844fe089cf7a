SELECT run_id, count(*) AS records FROM trip_records GROUP BY run_id
