-- with: fact_rows
SELECT hour, trips, CAST(rev AS DECIMAL(18,2)) AS revenue_total,
  CASE WHEN n_secs > 0 THEN CAST(sign(secs) * ((2 * abs(secs) * 10000 + n_secs) // (2 * n_secs)) AS DECIMAL(38,0)) * 0.0001 END::DECIMAL(18,4) AS avg_trip_seconds,
  CASE WHEN n_speed > 0 THEN CAST(sign(speed_u) * ((2 * abs(speed_u) * 10 + n_speed) // (2 * n_speed)) AS DECIMAL(38,0)) * 0.0001 END::DECIMAL(18,4) AS avg_speed_mph,
  CASE WHEN secs > 0 THEN CAST(sign(miles_u) * ((2 * abs(miles_u) * 3600 * 10 + secs) // (2 * secs)) AS DECIMAL(38,0)) * 0.0001 END::DECIMAL(18,4) AS weighted_speed_mph
FROM (
  SELECT trip_hour AS hour, count(*) AS trips, sum(trip_total) AS rev,
         CAST(sum(trip_seconds) AS HUGEINT) AS secs, count(trip_seconds) AS n_secs,
         CAST(sum(speed_mph) * 1000 AS HUGEINT) AS speed_u, count(speed_mph) AS n_speed,
         CAST(sum(trip_miles) * 1000 AS HUGEINT) AS miles_u
  FROM fact_rows GROUP BY 1
) g
