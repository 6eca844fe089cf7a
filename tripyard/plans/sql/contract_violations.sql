-- with: record_pairs
SELECT page_id, row_in_page, 'trip_id' AS column_name, 'missing_key' AS reason FROM record_pairs WHERE r_trip_id IS NULL OR r_trip_id = ''
UNION ALL
SELECT page_id, row_in_page, 'trip_start_timestamp', 'unparseable' FROM record_pairs WHERE r_trip_start_timestamp IS NOT NULL AND r_trip_start_timestamp <> 'NaN' AND t_trip_start_timestamp IS NULL
UNION ALL
SELECT page_id, row_in_page, 'trip_end_timestamp', 'unparseable' FROM record_pairs WHERE r_trip_end_timestamp IS NOT NULL AND r_trip_end_timestamp <> 'NaN' AND t_trip_end_timestamp IS NULL
UNION ALL
SELECT page_id, row_in_page, 'trip_seconds', 'unparseable' FROM record_pairs WHERE r_trip_seconds IS NOT NULL AND r_trip_seconds <> 'NaN' AND t_trip_seconds IS NULL
UNION ALL
SELECT page_id, row_in_page, 'trip_miles', 'unparseable' FROM record_pairs WHERE r_trip_miles IS NOT NULL AND r_trip_miles <> 'NaN' AND t_trip_miles IS NULL
UNION ALL
SELECT page_id, row_in_page, 'pickup_community_area', 'unparseable' FROM record_pairs WHERE r_pickup_community_area IS NOT NULL AND r_pickup_community_area <> 'NaN' AND t_pickup_community_area IS NULL
UNION ALL
SELECT page_id, row_in_page, 'dropoff_community_area', 'unparseable' FROM record_pairs WHERE r_dropoff_community_area IS NOT NULL AND r_dropoff_community_area <> 'NaN' AND t_dropoff_community_area IS NULL
UNION ALL
SELECT page_id, row_in_page, 'fare', 'unparseable' FROM record_pairs WHERE r_fare IS NOT NULL AND r_fare <> 'NaN' AND t_fare IS NULL
UNION ALL
SELECT page_id, row_in_page, 'tips', 'unparseable' FROM record_pairs WHERE r_tips IS NOT NULL AND r_tips <> 'NaN' AND t_tips IS NULL
UNION ALL
SELECT page_id, row_in_page, 'tolls', 'unparseable' FROM record_pairs WHERE r_tolls IS NOT NULL AND r_tolls <> 'NaN' AND t_tolls IS NULL
UNION ALL
SELECT page_id, row_in_page, 'extras', 'unparseable' FROM record_pairs WHERE r_extras IS NOT NULL AND r_extras <> 'NaN' AND t_extras IS NULL
UNION ALL
SELECT page_id, row_in_page, 'trip_total', 'unparseable' FROM record_pairs WHERE r_trip_total IS NOT NULL AND r_trip_total <> 'NaN' AND t_trip_total IS NULL
UNION ALL
SELECT page_id, row_in_page, 'pickup_centroid_latitude', 'unparseable' FROM record_pairs WHERE r_pickup_centroid_latitude IS NOT NULL AND r_pickup_centroid_latitude <> 'NaN' AND t_pickup_centroid_latitude IS NULL
UNION ALL
SELECT page_id, row_in_page, 'pickup_centroid_longitude', 'unparseable' FROM record_pairs WHERE r_pickup_centroid_longitude IS NOT NULL AND r_pickup_centroid_longitude <> 'NaN' AND t_pickup_centroid_longitude IS NULL
UNION ALL
SELECT page_id, row_in_page, 'dropoff_centroid_latitude', 'unparseable' FROM record_pairs WHERE r_dropoff_centroid_latitude IS NOT NULL AND r_dropoff_centroid_latitude <> 'NaN' AND t_dropoff_centroid_latitude IS NULL
UNION ALL
SELECT page_id, row_in_page, 'dropoff_centroid_longitude', 'unparseable' FROM record_pairs WHERE r_dropoff_centroid_longitude IS NOT NULL AND r_dropoff_centroid_longitude <> 'NaN' AND t_dropoff_centroid_longitude IS NULL
UNION ALL
SELECT page_id, row_in_page, 'trip_id', 'too_long' FROM record_pairs WHERE length(r_trip_id) > 64
UNION ALL
SELECT page_id, row_in_page, 'payment_type', 'too_long' FROM record_pairs WHERE length(r_payment_type) > 32
UNION ALL
SELECT page_id, row_in_page, 'company', 'too_long' FROM record_pairs WHERE length(r_company) > 128
