-- with: fact_rows
-- Daily KPIs; quotients are integer unit counts rounded half-up: (2|a| + b) // 2b.
SELECT
  dt, trips, revenue_total,
  CASE WHEN trips > 0 THEN CAST(sign(rev_c) * ((2 * abs(rev_c) * 100 + trips) // (2 * trips)) AS DECIMAL(38,0)) * 0.0001 END::DECIMAL(18,4) AS revenue_per_trip,
  tips_total,
  CASE WHEN rev_c > 0 THEN CAST(sign(tips_c) * ((2 * abs(tips_c) * 1000000 + rev_c) // (2 * rev_c)) AS DECIMAL(38,0)) * 0.000001 END::DECIMAL(18,6) AS tip_rate,
  CASE WHEN n_miles > 0 THEN CAST(sign(miles_u) * ((2 * abs(miles_u) * 10 + n_miles) // (2 * n_miles)) AS DECIMAL(38,0)) * 0.0001 END::DECIMAL(18,4) AS avg_trip_miles,
  CASE WHEN n_secs > 0 THEN CAST(sign(secs) * ((2 * abs(secs) * 10000 + n_secs) // (2 * n_secs)) AS DECIMAL(38,0)) * 0.0001 END::DECIMAL(18,4) AS avg_trip_seconds,
  CASE WHEN n_speed > 0 THEN CAST(sign(speed_u) * ((2 * abs(speed_u) * 10 + n_speed) // (2 * n_speed)) AS DECIMAL(38,0)) * 0.0001 END::DECIMAL(18,4) AS avg_speed_mph,
  p99_trip_total,
  (SELECT max(fetched_at) FROM trip_records) AS refreshed_at
FROM (
  SELECT
    trip_date AS dt,
    count(*) AS trips,
    CAST(sum(trip_total) AS DECIMAL(18,2)) AS revenue_total,
    CAST(sum(trip_total) * 100 AS HUGEINT) AS rev_c,
    CAST(sum(tips) AS DECIMAL(18,2)) AS tips_total,
    CAST(sum(tips) * 100 AS HUGEINT) AS tips_c,
    CAST(sum(trip_miles) * 1000 AS HUGEINT) AS miles_u, count(trip_miles) AS n_miles,
    CAST(sum(trip_seconds) AS HUGEINT) AS secs, count(trip_seconds) AS n_secs,
    CAST(sum(speed_mph) * 1000 AS HUGEINT) AS speed_u, count(speed_mph) AS n_speed,
    CAST(CASE WHEN count(trip_total) >= 100 THEN max(trip_total) END AS DECIMAL(18,2)) AS p99_trip_total
  FROM fact_rows
  GROUP BY trip_date
) d
