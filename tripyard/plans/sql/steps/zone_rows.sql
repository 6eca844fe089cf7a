-- with: fact_rows
-- zone_kpis rows.
SELECT trip_date AS dt, 'pickup' AS zone_type, pickup_community_area AS community_area, count(*) AS trips,
       CAST(sum(trip_total) AS DECIMAL(18,2)) AS revenue_total
FROM fact_rows WHERE pickup_community_area IS NOT NULL
GROUP BY 1, 2, 3
UNION ALL
SELECT trip_date, 'dropoff', dropoff_community_area, count(*), CAST(sum(trip_total) AS DECIMAL(18,2))
FROM fact_rows WHERE dropoff_community_area IS NOT NULL
GROUP BY 1, 2, 3
