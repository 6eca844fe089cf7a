-- with: merged_staging
-- Fact rows: staged trips with a start, plus date, hour and speed (half-up to 3 places).
SELECT
  trip_id, trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_miles,
  pickup_community_area, dropoff_community_area, payment_type, company,
  fare, tips, tolls, extras, trip_total,
  pickup_centroid_latitude, pickup_centroid_longitude, dropoff_centroid_latitude, dropoff_centroid_longitude,
  CAST(trip_start_timestamp AS DATE) AS trip_date,
  CAST(hour(trip_start_timestamp) AS TINYINT) AS trip_hour,
  CASE WHEN trip_seconds > 0 AND trip_miles IS NOT NULL THEN TRY_CAST(
    CAST(((2 * CAST(trip_miles * 1000 AS HUGEINT) * 3600 + trip_seconds) // (2 * CAST(trip_seconds AS HUGEINT))) AS DECIMAL(38,0)) * 0.001
    AS DECIMAL(10,3)) END AS speed_mph,
  ingested_at, source_hash
FROM merged_staging
WHERE trip_start_timestamp IS NOT NULL
