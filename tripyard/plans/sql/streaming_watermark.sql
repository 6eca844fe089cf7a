-- with: typed_records
SELECT run_id, run_max_start,
       max(run_max_start) OVER (ORDER BY run_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS watermark_after
FROM (SELECT run_id, max(trip_start_timestamp) AS run_max_start FROM typed_records GROUP BY run_id) g
