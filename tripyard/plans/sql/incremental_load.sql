-- with: typed_records
SELECT * FROM (
  SELECT
    trip_id, trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_miles,
    pickup_community_area, dropoff_community_area, payment_type, company,
    fare, tips, tolls, extras, trip_total,
    pickup_centroid_latitude, pickup_centroid_longitude, dropoff_centroid_latitude, dropoff_centroid_longitude,
    (SELECT max(fetched_at) FROM trip_records) AS ingested_at,
    CAST(NULL AS VARCHAR) AS source_hash
  FROM typed_records
  WHERE trip_id IS NOT NULL AND trip_id <> ''
    AND trip_start_timestamp > (SELECT last_watermark_ts FROM ingestion_state WHERE dataset = 'm7tq-4rcz')
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY run_id DESC, page_offset DESC, row_in_page DESC, page_id DESC) = 1
) b
UNION ALL
SELECT s.* FROM stg_snapshot s
WHERE s.trip_id NOT IN (
  SELECT trip_id FROM typed_records
  WHERE trip_id IS NOT NULL AND trip_id <> ''
    AND trip_start_timestamp > (SELECT last_watermark_ts FROM ingestion_state WHERE dataset = 'm7tq-4rcz'))
