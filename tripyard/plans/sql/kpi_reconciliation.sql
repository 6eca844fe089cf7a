-- with: daily_rows, zone_rows
SELECT dt, check_name, expected, actual, expected IS NOT DISTINCT FROM actual AS ok
FROM (
  SELECT d.dt, 'hourly_trips' AS check_name, CAST(d.trips AS DECIMAL(18,2)) AS expected,
         (SELECT CAST(sum(trips) AS DECIMAL(18,2)) FROM (SELECT trip_date AS dt, count(*) AS trips FROM fact_rows GROUP BY trip_date, trip_hour) h WHERE h.dt = d.dt) AS actual
  FROM daily_rows d
  UNION ALL
  SELECT d.dt, 'hourly_revenue', d.revenue_total,
         (SELECT CAST(sum(rev) AS DECIMAL(18,2)) FROM (SELECT trip_date AS dt, CAST(sum(trip_total) AS DECIMAL(18,2)) AS rev FROM fact_rows GROUP BY trip_date, trip_hour) h WHERE h.dt = d.dt)
  FROM daily_rows d
  UNION ALL
  SELECT d.dt, 'payment_trips', CAST(d.trips AS DECIMAL(18,2)),
         (SELECT CAST(sum(trips) AS DECIMAL(18,2)) FROM (SELECT trip_date AS dt, count(*) AS trips FROM fact_rows GROUP BY trip_date, coalesce(payment_type, 'Unknown')) p WHERE p.dt = d.dt)
  FROM daily_rows d
  UNION ALL
  SELECT d.dt, 'payment_revenue', d.revenue_total,
         (SELECT CAST(sum(rev) AS DECIMAL(18,2)) FROM (SELECT trip_date AS dt, CAST(sum(trip_total) AS DECIMAL(18,2)) AS rev FROM fact_rows GROUP BY trip_date, coalesce(payment_type, 'Unknown')) p WHERE p.dt = d.dt)
  FROM daily_rows d
  UNION ALL
  SELECT d.dt, 'pickup_trips',
         (SELECT CAST(count(pickup_community_area) AS DECIMAL(18,2)) FROM fact_rows f WHERE f.trip_date = d.dt),
         (SELECT CAST(sum(trips) AS DECIMAL(18,2)) FROM zone_rows z WHERE z.dt = d.dt AND z.zone_type = 'pickup')
  FROM daily_rows d
  UNION ALL
  SELECT d.dt, 'dropoff_trips',
         (SELECT CAST(count(dropoff_community_area) AS DECIMAL(18,2)) FROM fact_rows f WHERE f.trip_date = d.dt),
         (SELECT CAST(sum(trips) AS DECIMAL(18,2)) FROM zone_rows z WHERE z.dt = d.dt AND z.zone_type = 'dropoff')
  FROM daily_rows d
) c
