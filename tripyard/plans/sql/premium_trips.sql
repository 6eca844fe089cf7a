-- with: p99_rows
SELECT f.trip_id, f.trip_date, f.company, f.payment_type, f.trip_total, p.p99_exact,
       CAST(f.trip_total - p.p99_exact AS DECIMAL(18,2)) AS excess
FROM fact_rows f JOIN p99_rows p ON f.trip_date = p.dt
WHERE f.trip_total > p.p99_exact
