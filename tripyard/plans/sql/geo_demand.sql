-- with: fact_rows
SELECT 'pickup' AS zone_type, pickup_centroid_latitude AS latitude, pickup_centroid_longitude AS longitude,
       count(*) AS trips, CAST(sum(trip_total) AS DECIMAL(18,2)) AS revenue_total
FROM fact_rows WHERE pickup_centroid_latitude IS NOT NULL AND pickup_centroid_longitude IS NOT NULL
GROUP BY 1, 2, 3
UNION ALL
SELECT 'dropoff', dropoff_centroid_latitude, dropoff_centroid_longitude, count(*), CAST(sum(trip_total) AS DECIMAL(18,2))
FROM fact_rows WHERE dropoff_centroid_latitude IS NOT NULL AND dropoff_centroid_longitude IS NOT NULL
GROUP BY 1, 2, 3
