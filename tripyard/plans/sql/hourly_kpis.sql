-- with: fact_rows
SELECT
  dt, hour, trips, revenue_total,
  CASE WHEN n_secs > 0 THEN CAST(sign(secs) * ((2 * abs(secs) * 10000 + n_secs) // (2 * n_secs)) AS DECIMAL(38,0)) * 0.0001 END::DECIMAL(18,4) AS avg_trip_seconds,
  CASE WHEN n_speed > 0 THEN CAST(sign(speed_u) * ((2 * abs(speed_u) * 10 + n_speed) // (2 * n_speed)) AS DECIMAL(38,0)) * 0.0001 END::DECIMAL(18,4) AS avg_speed_mph
FROM (
  SELECT
    trip_date AS dt, trip_hour AS hour, count(*) AS trips,
    CAST(sum(trip_total) AS DECIMAL(18,2)) AS revenue_total,
    CAST(sum(trip_seconds) AS HUGEINT) AS secs, count(trip_seconds) AS n_secs,
    CAST(sum(speed_mph) * 1000 AS HUGEINT) AS speed_u, count(speed_mph) AS n_speed
  FROM fact_rows
  GROUP BY trip_date, trip_hour
) h
