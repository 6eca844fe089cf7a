-- with: fact_rows
SELECT trip_date AS dt, coalesce(payment_type, 'Unknown') AS payment_type, count(*) AS trips,
       CAST(sum(trip_total) AS DECIMAL(18,2)) AS revenue_total
FROM fact_rows
GROUP BY 1, 2
