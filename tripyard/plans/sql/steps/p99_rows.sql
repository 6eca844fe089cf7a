-- with: fact_rows
-- The ceil(0.99 n)-th smallest non-NULL total per day.
SELECT trip_date AS dt, count(trip_total) AS totals,
       CAST(percentile_disc(0.99) WITHIN GROUP (ORDER BY trip_total) AS DECIMAL(18,2)) AS p99_exact
FROM fact_rows
GROUP BY trip_date
