-- with: fact_rows
SELECT pickup_area, dropoff_area, trips, revenue_total,
  CASE WHEN trips > 0 THEN CAST(sign(rev_c) * ((2 * abs(rev_c) * 100 + trips) // (2 * trips)) AS DECIMAL(38,0)) * 0.0001 END::DECIMAL(18,4) AS ticket
FROM (SELECT pickup_community_area AS pickup_area, dropoff_community_area AS dropoff_area, count(*) AS trips,
             CAST(sum(trip_total) AS DECIMAL(18,2)) AS revenue_total, CAST(sum(trip_total) * 100 AS HUGEINT) AS rev_c
      FROM fact_rows WHERE pickup_community_area IS NOT NULL AND dropoff_community_area IS NOT NULL GROUP BY 1, 2) g
