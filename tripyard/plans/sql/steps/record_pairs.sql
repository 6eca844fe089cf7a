-- with: typed_records
-- Distinct landed records with their text (r_) and typed (t_) values side by side.
SELECT DISTINCT r.page_id, r.row_in_page, r.run_id, r.fetched_at, r.trip_id AS r_trip_id, r.trip_start_timestamp AS r_trip_start_timestamp, r.trip_end_timestamp AS r_trip_end_timestamp, r.trip_seconds AS r_trip_seconds, r.trip_miles AS r_trip_miles, r.pickup_community_area AS r_pickup_community_area, r.dropoff_community_area AS r_dropoff_community_area, r.payment_type AS r_payment_type, r.company AS r_company, r.fare AS r_fare, r.tips AS r_tips, r.tolls AS r_tolls, r.extras AS r_extras, r.trip_total AS r_trip_total, r.pickup_centroid_latitude AS r_pickup_centroid_latitude, r.pickup_centroid_longitude AS r_pickup_centroid_longitude, r.dropoff_centroid_latitude AS r_dropoff_centroid_latitude, r.dropoff_centroid_longitude AS r_dropoff_centroid_longitude, t.trip_start_timestamp AS t_trip_start_timestamp, t.trip_end_timestamp AS t_trip_end_timestamp, t.trip_seconds AS t_trip_seconds, t.trip_miles AS t_trip_miles, t.pickup_community_area AS t_pickup_community_area, t.dropoff_community_area AS t_dropoff_community_area, t.fare AS t_fare, t.tips AS t_tips, t.tolls AS t_tolls, t.extras AS t_extras, t.trip_total AS t_trip_total, t.pickup_centroid_latitude AS t_pickup_centroid_latitude, t.pickup_centroid_longitude AS t_pickup_centroid_longitude, t.dropoff_centroid_latitude AS t_dropoff_centroid_latitude, t.dropoff_centroid_longitude AS t_dropoff_centroid_longitude
FROM trip_records r JOIN typed_records t ON r.page_id = t.page_id AND r.row_in_page = t.row_in_page
