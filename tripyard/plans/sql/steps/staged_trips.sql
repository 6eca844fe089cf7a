-- with: typed_records
-- One row per non-empty trip_id: the record latest by run_id, page_offset, row_in_page wins whole.
SELECT
  trip_id, trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_miles,
  pickup_community_area, dropoff_community_area, payment_type, company,
  fare, tips, tolls, extras, trip_total,
  pickup_centroid_latitude, pickup_centroid_longitude, dropoff_centroid_latitude, dropoff_centroid_longitude,
  (SELECT max(fetched_at) FROM trip_records) AS ingested_at,
  CAST(NULL AS VARCHAR) AS source_hash
FROM typed_records
WHERE trip_id IS NOT NULL AND trip_id <> ''
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY run_id DESC, page_offset DESC, row_in_page DESC, page_id DESC) = 1
