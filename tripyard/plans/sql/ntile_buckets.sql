-- with: fact_rows
SELECT trip_id, trip_date, trip_total,
       CAST(ntile(100) OVER (PARTITION BY trip_date ORDER BY trip_total, trip_id) AS INTEGER) AS bucket
FROM fact_rows
WHERE trip_total IS NOT NULL
