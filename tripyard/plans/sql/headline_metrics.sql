-- with: fact_rows
SELECT
  trips,
  CAST(rev AS DECIMAL(18,2)) AS revenue_total,
  CASE WHEN trips > 0 THEN CAST(sign(rev_c) * ((2 * abs(rev_c) * 100 + trips) // (2 * trips)) AS DECIMAL(38,0)) * 0.0001 END::DECIMAL(18,4) AS revenue_per_trip,
  CAST(tips AS DECIMAL(18,2)) AS tips_total,
  CASE WHEN rev_c > 0 THEN CAST(sign(tips_c) * ((2 * abs(tips_c) * 1000000 + rev_c) // (2 * rev_c)) AS DECIMAL(38,0)) * 0.000001 END::DECIMAL(18,6) AS tip_rate,
  CASE WHEN n_secs > 0 THEN CAST(sign(secs) * ((2 * abs(secs) * 10000 + 60 * n_secs) // (2 * 60 * n_secs)) AS DECIMAL(38,0)) * 0.0001 END::DECIMAL(18,4) AS avg_trip_minutes,
  CASE WHEN secs > 0 THEN CAST(sign(miles_u) * ((2 * abs(miles_u) * 3600 * 10 + secs) // (2 * secs)) AS DECIMAL(38,0)) * 0.0001 END::DECIMAL(18,4) AS weighted_speed_mph,
  CASE WHEN miles_u > 0 THEN CAST(sign(rev_c) * ((2 * abs(rev_c) * 10 * 10000 + miles_u) // (2 * miles_u)) AS DECIMAL(38,0)) * 0.0001 END::DECIMAL(18,4) AS revenue_per_mile
FROM (
  SELECT count(*) AS trips, sum(trip_total) AS rev, CAST(sum(trip_total) * 100 AS HUGEINT) AS rev_c,
         sum(tips) AS tips, CAST(sum(tips) * 100 AS HUGEINT) AS tips_c,
         CAST(sum(trip_seconds) AS HUGEINT) AS secs, count(trip_seconds) AS n_secs,
         CAST(sum(trip_miles) * 1000 AS HUGEINT) AS miles_u
  FROM fact_rows
) t
