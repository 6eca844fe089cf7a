-- with: fact_rows
SELECT g.weekday, g.hour, g.trips, g.revenue_total,
  CAST(((2 * CAST(g.trips AS HUGEINT) * 10000 + d.days) // (2 * d.days)) AS DECIMAL(38,0)) * 0.0001::DECIMAL(18,4) AS avg_trips_per_day
FROM (SELECT CAST(isodow(trip_date) AS INTEGER) AS weekday, trip_hour AS hour, count(*) AS trips,
             CAST(sum(trip_total) AS DECIMAL(18,2)) AS revenue_total FROM fact_rows GROUP BY 1, 2) g
JOIN (SELECT CAST(isodow(trip_date) AS INTEGER) AS weekday, count(DISTINCT trip_date) AS days FROM fact_rows GROUP BY 1) d
  ON g.weekday = d.weekday
