-- with: fact_rows
SELECT payment_type, trips, revenue_total,
  CASE WHEN all_trips > 0 THEN CAST(((2 * CAST(trips AS HUGEINT) * 1000000 + all_trips) // (2 * all_trips)) AS DECIMAL(38,0)) * 0.000001 END::DECIMAL(18,6) AS trip_share,
  CASE WHEN all_c > 0 THEN CAST(sign(rev_c) * ((2 * abs(rev_c) * 1000000 + all_c) // (2 * all_c)) AS DECIMAL(38,0)) * 0.000001 END::DECIMAL(18,6) AS revenue_share
FROM (
  SELECT coalesce(payment_type, 'Unknown') AS payment_type, count(*) AS trips,
         CAST(sum(trip_total) AS DECIMAL(18,2)) AS revenue_total, CAST(sum(trip_total) * 100 AS HUGEINT) AS rev_c,
         (SELECT CAST(count(*) AS HUGEINT) FROM fact_rows) AS all_trips,
         (SELECT CAST(sum(trip_total) * 100 AS HUGEINT) FROM fact_rows) AS all_c
  FROM fact_rows GROUP BY 1
) g
