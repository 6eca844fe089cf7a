-- with: fact_rows
SELECT dt, company, trips, revenue_total, tips_total,
  CASE WHEN trips > 0 THEN CAST(sign(rev_c) * ((2 * abs(rev_c) * 100 + trips) // (2 * trips)) AS DECIMAL(38,0)) * 0.0001 END::DECIMAL(18,4) AS revenue_per_trip
FROM (SELECT trip_date AS dt, coalesce(company, 'Unknown') AS company, count(*) AS trips,
             CAST(sum(trip_total) AS DECIMAL(18,2)) AS revenue_total, CAST(sum(tips) AS DECIMAL(18,2)) AS tips_total,
             CAST(sum(trip_total) * 100 AS HUGEINT) AS rev_c
      FROM fact_rows GROUP BY 1, 2) g
