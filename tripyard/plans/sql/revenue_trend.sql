-- with: daily_rows
SELECT d.dt, d.trips, d.revenue_total,
       (SELECT sum(e.trips) FROM daily_rows e WHERE e.dt BETWEEN d.dt - INTERVAL 6 DAY AND d.dt) AS trips_7d,
       (SELECT CAST(sum(e.revenue_total) AS DECIMAL(18,2)) FROM daily_rows e WHERE e.dt BETWEEN d.dt - INTERVAL 6 DAY AND d.dt) AS revenue_7d
FROM daily_rows d
