-- with: p99_rows
SELECT dt, p99_exact, premium_trips, CAST(prem AS DECIMAL(18,2)) AS premium_revenue,
  CASE WHEN rev_c > 0 THEN CAST(sign(prem_c) * ((2 * abs(prem_c) * 1000000 + rev_c) // (2 * rev_c)) AS DECIMAL(38,0)) * 0.000001 END::DECIMAL(18,6) AS premium_share
FROM (
  SELECT p.dt, p.p99_exact,
         count(*) FILTER (WHERE f.trip_total > p.p99_exact) AS premium_trips,
         coalesce(sum(f.trip_total) FILTER (WHERE f.trip_total > p.p99_exact), 0) AS prem,
         CAST(coalesce(sum(f.trip_total) FILTER (WHERE f.trip_total > p.p99_exact), 0) * 100 AS HUGEINT) AS prem_c,
         CAST(sum(f.trip_total) * 100 AS HUGEINT) AS rev_c
  FROM p99_rows p JOIN fact_rows f ON f.trip_date = p.dt
  WHERE p.p99_exact IS NOT NULL
  GROUP BY p.dt, p.p99_exact
) g
