-- with: daily_rows
SELECT weekday, days, trips, CAST(rev AS DECIMAL(18,2)) AS revenue_total,
  CASE WHEN days > 0 THEN CAST(sign(rev_c) * ((2 * abs(rev_c) * 100 + days) // (2 * days)) AS DECIMAL(38,0)) * 0.0001 END::DECIMAL(18,4) AS avg_daily_revenue
FROM (
  SELECT CAST(isodow(dt) AS INTEGER) AS weekday, count(*) AS days, CAST(sum(trips) AS BIGINT) AS trips,
         sum(revenue_total) AS rev, CAST(sum(revenue_total) * 100 AS HUGEINT) AS rev_c
  FROM daily_rows GROUP BY 1
) g
