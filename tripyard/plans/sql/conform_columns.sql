-- with: line_fields
SELECT line_id, trip_id, trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_miles, pickup_community_area, dropoff_community_area, payment_type, company, fare, tips, tolls, extras, trip_total, pickup_centroid_latitude, pickup_centroid_longitude, dropoff_centroid_latitude, dropoff_centroid_longitude FROM line_fields WHERE valid
