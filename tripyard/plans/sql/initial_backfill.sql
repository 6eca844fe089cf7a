-- with: typed_lines
SELECT
  trip_id, trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_miles,
  pickup_community_area, dropoff_community_area, payment_type, company,
  fare, tips, tolls, extras, trip_total,
  pickup_centroid_latitude, pickup_centroid_longitude, dropoff_centroid_latitude, dropoff_centroid_longitude,
  (SELECT CAST(CAST(max(since_date) AS DATE) AS TIMESTAMP) FROM trip_lines) AS ingested_at,
  CAST(NULL AS VARCHAR) AS source_hash
FROM typed_lines
WHERE trip_id IS NOT NULL AND trip_id <> ''
  AND trip_start_timestamp > (SELECT max(trip_start_timestamp) - INTERVAL 60 DAY FROM typed_lines)
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY run_id DESC, page_offset DESC, line_no DESC, line_id DESC) = 1
