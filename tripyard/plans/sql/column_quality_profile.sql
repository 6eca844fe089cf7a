-- with: record_pairs
SELECT 'trip_id' AS column_name, count(*) AS records, count(*) FILTER (WHERE r_trip_id IS NULL) AS null_count, count(*) FILTER (WHERE r_trip_id = '') AS empty_count, count(*) FILTER (WHERE r_trip_id = 'NaN') AS nan_count, CAST(0 AS BIGINT) AS unparseable_count FROM record_pairs
UNION ALL
SELECT 'trip_start_timestamp' AS column_name, count(*) AS records, count(*) FILTER (WHERE r_trip_start_timestamp IS NULL) AS null_count, count(*) FILTER (WHERE r_trip_start_timestamp = '') AS empty_count, count(*) FILTER (WHERE r_trip_start_timestamp = 'NaN') AS nan_count, count(*) FILTER (WHERE r_trip_start_timestamp <> '' AND r_trip_start_timestamp <> 'NaN' AND t_trip_start_timestamp IS NULL) AS unparseable_count FROM record_pairs
UNION ALL
SELECT 'trip_end_timestamp' AS column_name, count(*) AS records, count(*) FILTER (WHERE r_trip_end_timestamp IS NULL) AS null_count, count(*) FILTER (WHERE r_trip_end_timestamp = '') AS empty_count, count(*) FILTER (WHERE r_trip_end_timestamp = 'NaN') AS nan_count, count(*) FILTER (WHERE r_trip_end_timestamp <> '' AND r_trip_end_timestamp <> 'NaN' AND t_trip_end_timestamp IS NULL) AS unparseable_count FROM record_pairs
UNION ALL
SELECT 'trip_seconds' AS column_name, count(*) AS records, count(*) FILTER (WHERE r_trip_seconds IS NULL) AS null_count, count(*) FILTER (WHERE r_trip_seconds = '') AS empty_count, count(*) FILTER (WHERE r_trip_seconds = 'NaN') AS nan_count, count(*) FILTER (WHERE r_trip_seconds <> '' AND r_trip_seconds <> 'NaN' AND t_trip_seconds IS NULL) AS unparseable_count FROM record_pairs
UNION ALL
SELECT 'trip_miles' AS column_name, count(*) AS records, count(*) FILTER (WHERE r_trip_miles IS NULL) AS null_count, count(*) FILTER (WHERE r_trip_miles = '') AS empty_count, count(*) FILTER (WHERE r_trip_miles = 'NaN') AS nan_count, count(*) FILTER (WHERE r_trip_miles <> '' AND r_trip_miles <> 'NaN' AND t_trip_miles IS NULL) AS unparseable_count FROM record_pairs
UNION ALL
SELECT 'pickup_community_area' AS column_name, count(*) AS records, count(*) FILTER (WHERE r_pickup_community_area IS NULL) AS null_count, count(*) FILTER (WHERE r_pickup_community_area = '') AS empty_count, count(*) FILTER (WHERE r_pickup_community_area = 'NaN') AS nan_count, count(*) FILTER (WHERE r_pickup_community_area <> '' AND r_pickup_community_area <> 'NaN' AND t_pickup_community_area IS NULL) AS unparseable_count FROM record_pairs
UNION ALL
SELECT 'dropoff_community_area' AS column_name, count(*) AS records, count(*) FILTER (WHERE r_dropoff_community_area IS NULL) AS null_count, count(*) FILTER (WHERE r_dropoff_community_area = '') AS empty_count, count(*) FILTER (WHERE r_dropoff_community_area = 'NaN') AS nan_count, count(*) FILTER (WHERE r_dropoff_community_area <> '' AND r_dropoff_community_area <> 'NaN' AND t_dropoff_community_area IS NULL) AS unparseable_count FROM record_pairs
UNION ALL
SELECT 'payment_type' AS column_name, count(*) AS records, count(*) FILTER (WHERE r_payment_type IS NULL) AS null_count, count(*) FILTER (WHERE r_payment_type = '') AS empty_count, count(*) FILTER (WHERE r_payment_type = 'NaN') AS nan_count, CAST(0 AS BIGINT) AS unparseable_count FROM record_pairs
UNION ALL
SELECT 'company' AS column_name, count(*) AS records, count(*) FILTER (WHERE r_company IS NULL) AS null_count, count(*) FILTER (WHERE r_company = '') AS empty_count, count(*) FILTER (WHERE r_company = 'NaN') AS nan_count, CAST(0 AS BIGINT) AS unparseable_count FROM record_pairs
UNION ALL
SELECT 'fare' AS column_name, count(*) AS records, count(*) FILTER (WHERE r_fare IS NULL) AS null_count, count(*) FILTER (WHERE r_fare = '') AS empty_count, count(*) FILTER (WHERE r_fare = 'NaN') AS nan_count, count(*) FILTER (WHERE r_fare <> '' AND r_fare <> 'NaN' AND t_fare IS NULL) AS unparseable_count FROM record_pairs
UNION ALL
SELECT 'tips' AS column_name, count(*) AS records, count(*) FILTER (WHERE r_tips IS NULL) AS null_count, count(*) FILTER (WHERE r_tips = '') AS empty_count, count(*) FILTER (WHERE r_tips = 'NaN') AS nan_count, count(*) FILTER (WHERE r_tips <> '' AND r_tips <> 'NaN' AND t_tips IS NULL) AS unparseable_count FROM record_pairs
UNION ALL
SELECT 'tolls' AS column_name, count(*) AS records, count(*) FILTER (WHERE r_tolls IS NULL) AS null_count, count(*) FILTER (WHERE r_tolls = '') AS empty_count, count(*) FILTER (WHERE r_tolls = 'NaN') AS nan_count, count(*) FILTER (WHERE r_tolls <> '' AND r_tolls <> 'NaN' AND t_tolls IS NULL) AS unparseable_count FROM record_pairs
UNION ALL
SELECT 'extras' AS column_name, count(*) AS records, count(*) FILTER (WHERE r_extras IS NULL) AS null_count, count(*) FILTER (WHERE r_extras = '') AS empty_count, count(*) FILTER (WHERE r_extras = 'NaN') AS nan_count, count(*) FILTER (WHERE r_extras <> '' AND r_extras <> 'NaN' AND t_extras IS NULL) AS unparseable_count FROM record_pairs
UNION ALL
SELECT 'trip_total' AS column_name, count(*) AS records, count(*) FILTER (WHERE r_trip_total IS NULL) AS null_count, count(*) FILTER (WHERE r_trip_total = '') AS empty_count, count(*) FILTER (WHERE r_trip_total = 'NaN') AS nan_count, count(*) FILTER (WHERE r_trip_total <> '' AND r_trip_total <> 'NaN' AND t_trip_total IS NULL) AS unparseable_count FROM record_pairs
UNION ALL
SELECT 'pickup_centroid_latitude' AS column_name, count(*) AS records, count(*) FILTER (WHERE r_pickup_centroid_latitude IS NULL) AS null_count, count(*) FILTER (WHERE r_pickup_centroid_latitude = '') AS empty_count, count(*) FILTER (WHERE r_pickup_centroid_latitude = 'NaN') AS nan_count, count(*) FILTER (WHERE r_pickup_centroid_latitude <> '' AND r_pickup_centroid_latitude <> 'NaN' AND t_pickup_centroid_latitude IS NULL) AS unparseable_count FROM record_pairs
UNION ALL
SELECT 'pickup_centroid_longitude' AS column_name, count(*) AS records, count(*) FILTER (WHERE r_pickup_centroid_longitude IS NULL) AS null_count, count(*) FILTER (WHERE r_pickup_centroid_longitude = '') AS empty_count, count(*) FILTER (WHERE r_pickup_centroid_longitude = 'NaN') AS nan_count, count(*) FILTER (WHERE r_pickup_centroid_longitude <> '' AND r_pickup_centroid_longitude <> 'NaN' AND t_pickup_centroid_longitude IS NULL) AS unparseable_count FROM record_pairs
UNION ALL
SELECT 'dropoff_centroid_latitude' AS column_name, count(*) AS records, count(*) FILTER (WHERE r_dropoff_centroid_latitude IS NULL) AS null_count, count(*) FILTER (WHERE r_dropoff_centroid_latitude = '') AS empty_count, count(*) FILTER (WHERE r_dropoff_centroid_latitude = 'NaN') AS nan_count, count(*) FILTER (WHERE r_dropoff_centroid_latitude <> '' AND r_dropoff_centroid_latitude <> 'NaN' AND t_dropoff_centroid_latitude IS NULL) AS unparseable_count FROM record_pairs
UNION ALL
SELECT 'dropoff_centroid_longitude' AS column_name, count(*) AS records, count(*) FILTER (WHERE r_dropoff_centroid_longitude IS NULL) AS null_count, count(*) FILTER (WHERE r_dropoff_centroid_longitude = '') AS empty_count, count(*) FILTER (WHERE r_dropoff_centroid_longitude = 'NaN') AS nan_count, count(*) FILTER (WHERE r_dropoff_centroid_longitude <> '' AND r_dropoff_centroid_longitude <> 'NaN' AND t_dropoff_centroid_longitude IS NULL) AS unparseable_count FROM record_pairs
