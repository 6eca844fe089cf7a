SELECT page_id, row_in_page, max(run_id) AS run_id, max(trip_id) AS trip_id, count(*) AS copies
FROM trip_records GROUP BY 1, 2 HAVING count(*) > 1
