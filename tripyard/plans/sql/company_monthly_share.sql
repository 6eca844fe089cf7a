-- with: fact_rows
SELECT month, company, trips, revenue_total,
  CASE WHEN tot > 0 AND rev_c IS NOT NULL THEN CAST(sign(rev_c) * ((2 * abs(rev_c) * 1000000 + tot) // (2 * tot)) AS DECIMAL(38,0)) * 0.000001 END::DECIMAL(18,6) AS share
FROM (
  SELECT month, company, trips, revenue_total, rev_c, sum(rev_c) OVER (PARTITION BY month) AS tot
  FROM (SELECT CAST(date_trunc('month', trip_date) AS DATE) AS month, coalesce(company, 'Unknown') AS company, count(*) AS trips,
               CAST(sum(trip_total) AS DECIMAL(18,2)) AS revenue_total, CAST(sum(trip_total) * 100 AS HUGEINT) AS rev_c
        FROM fact_rows GROUP BY 1, 2) g
) s
