-- with: line_fields
-- Valid archive lines with the 18 source fields typed by the staging rules.
SELECT
  line_id, run_id, page_offset, line_no, trip_id,
  CASE WHEN regexp_matches(trip_start_timestamp, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$')
       THEN TRY_CAST(regexp_replace(trip_start_timestamp, '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) END AS trip_start_timestamp,
  CASE WHEN regexp_matches(trip_end_timestamp, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$')
       THEN TRY_CAST(regexp_replace(trip_end_timestamp, '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) END AS trip_end_timestamp,
  CASE WHEN d_seconds = floor(d_seconds) AND d_seconds BETWEEN -2147483648 AND 2147483647 THEN CAST(d_seconds AS INTEGER) END AS trip_seconds,
  TRY_CAST(trip_miles AS DECIMAL(10,3)) AS trip_miles,
  CASE WHEN d_pickup = floor(d_pickup) AND d_pickup BETWEEN -2147483648 AND 2147483647 THEN CAST(d_pickup AS INTEGER) END AS pickup_community_area,
  CASE WHEN d_dropoff = floor(d_dropoff) AND d_dropoff BETWEEN -2147483648 AND 2147483647 THEN CAST(d_dropoff AS INTEGER) END AS dropoff_community_area,
  payment_type,
  company,
  TRY_CAST(fare AS DECIMAL(10,2)) AS fare,
  TRY_CAST(tips AS DECIMAL(10,2)) AS tips,
  TRY_CAST(tolls AS DECIMAL(10,2)) AS tolls,
  TRY_CAST(extras AS DECIMAL(10,2)) AS extras,
  TRY_CAST(trip_total AS DECIMAL(10,2)) AS trip_total,
  TRY_CAST(pickup_centroid_latitude AS DECIMAL(10,7)) AS pickup_centroid_latitude,
  TRY_CAST(pickup_centroid_longitude AS DECIMAL(10,7)) AS pickup_centroid_longitude,
  TRY_CAST(dropoff_centroid_latitude AS DECIMAL(10,7)) AS dropoff_centroid_latitude,
  TRY_CAST(dropoff_centroid_longitude AS DECIMAL(10,7)) AS dropoff_centroid_longitude
FROM (
  SELECT *,
    TRY_CAST(trip_seconds AS DECIMAL(38,18)) AS d_seconds,
    TRY_CAST(pickup_community_area AS DECIMAL(38,18)) AS d_pickup,
    TRY_CAST(dropoff_community_area AS DECIMAL(38,18)) AS d_dropoff
  FROM line_fields WHERE valid
) r
