-- with: typed_records
-- Staging rebuilt after every run from all records up to it, compared day by day with the staging before.
WITH points AS (
  SELECT run_id, lag(run_id, 1, -1) OVER (ORDER BY run_id) AS before FROM (SELECT DISTINCT run_id FROM typed_records) r
), moments AS (SELECT run_id AS upto FROM points UNION ALL SELECT -1),
latest AS (
  SELECT m.upto, t.trip_id, t.trip_start_timestamp, t.trip_total
  FROM moments m JOIN typed_records t ON t.run_id <= m.upto
  WHERE t.trip_id <> ''
  QUALIFY row_number() OVER (PARTITION BY m.upto, t.trip_id ORDER BY t.run_id DESC, t.page_offset DESC, t.row_in_page DESC, t.page_id DESC) = 1
), stagings AS (
  SELECT * FROM latest
  UNION ALL
  SELECT m.upto, s.trip_id, s.trip_start_timestamp, s.trip_total FROM moments m, stg_snapshot s
  WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.upto = m.upto AND l.trip_id = s.trip_id)
), days AS (
  SELECT upto, CAST(trip_start_timestamp AS DATE) AS dt, count(*) AS trips, sum(trip_total) AS revenue
  FROM stagings WHERE trip_start_timestamp IS NOT NULL GROUP BY ALL
), changes AS (
  SELECT coalesce(a.run_id, b.run_id) AS run_id, coalesce(a.dt, b.dt) AS dt,
         coalesce(a.trips, 0) AS trips, a.revenue AS revenue, coalesce(b.trips, 0) AS trips_before, b.revenue AS revenue_before
  FROM (SELECT p.run_id, d.* FROM points p JOIN days d ON d.upto = p.run_id) a
  FULL JOIN (SELECT p.run_id, d.* FROM points p JOIN days d ON d.upto = p.before) b ON a.run_id = b.run_id AND a.dt = b.dt
)
SELECT run_id, dt, trips, CAST(revenue AS DECIMAL(18,2)) AS revenue_total, trips - trips_before AS trips_change,
       CAST(coalesce(revenue, 0) - coalesce(revenue_before, 0) AS DECIMAL(18,2)) AS revenue_change
FROM changes
WHERE trips <> trips_before OR revenue IS DISTINCT FROM revenue_before
