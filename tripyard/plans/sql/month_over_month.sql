-- with: daily_rows
SELECT c.month, c.trips, c.revenue_total, p.trips AS prev_trips, p.revenue_total AS prev_revenue,
  CASE WHEN p.trips > 0 THEN CAST(sign(c.trips - p.trips) * ((2 * abs(CAST(c.trips - p.trips AS HUGEINT)) * 1000000 + p.trips) // (2 * CAST(p.trips AS HUGEINT))) AS DECIMAL(38,0)) * 0.000001 END::DECIMAL(18,6) AS trips_change,
  CASE WHEN p.rev_c > 0 AND c.rev_c IS NOT NULL THEN CAST(sign(c.rev_c - p.rev_c) * ((2 * abs(c.rev_c - p.rev_c) * 1000000 + p.rev_c) // (2 * p.rev_c)) AS DECIMAL(38,0)) * 0.000001 END::DECIMAL(18,6) AS revenue_change
FROM (SELECT CAST(date_trunc('month', dt) AS DATE) AS month, CAST(sum(trips) AS BIGINT) AS trips, CAST(sum(revenue_total) AS DECIMAL(18,2)) AS revenue_total,
             CAST(sum(revenue_total) * 100 AS HUGEINT) AS rev_c FROM daily_rows GROUP BY 1) c
LEFT JOIN (SELECT CAST(date_trunc('month', dt) AS DATE) AS month, CAST(sum(trips) AS BIGINT) AS trips, CAST(sum(revenue_total) AS DECIMAL(18,2)) AS revenue_total,
             CAST(sum(revenue_total) * 100 AS HUGEINT) AS rev_c FROM daily_rows GROUP BY 1) p
  ON p.month = CAST(c.month - INTERVAL 1 MONTH AS DATE)
