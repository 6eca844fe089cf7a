-- with: typed_records
SELECT trip_id, records, versions, first_run, last_run,
  list_filter([CASE WHEN NOT (first_c.company IS NOT DISTINCT FROM last_c.company) THEN 'company' END, CASE WHEN NOT (first_c.dropoff_centroid_latitude IS NOT DISTINCT FROM last_c.dropoff_centroid_latitude) THEN 'dropoff_centroid_latitude' END, CASE WHEN NOT (first_c.dropoff_centroid_longitude IS NOT DISTINCT FROM last_c.dropoff_centroid_longitude) THEN 'dropoff_centroid_longitude' END, CASE WHEN NOT (first_c.dropoff_community_area IS NOT DISTINCT FROM last_c.dropoff_community_area) THEN 'dropoff_community_area' END, CASE WHEN NOT (first_c.extras IS NOT DISTINCT FROM last_c.extras) THEN 'extras' END, CASE WHEN NOT (first_c.fare IS NOT DISTINCT FROM last_c.fare) THEN 'fare' END, CASE WHEN NOT (first_c.payment_type IS NOT DISTINCT FROM last_c.payment_type) THEN 'payment_type' END, CASE WHEN NOT (first_c.pickup_centroid_latitude IS NOT DISTINCT FROM last_c.pickup_centroid_latitude) THEN 'pickup_centroid_latitude' END, CASE WHEN NOT (first_c.pickup_centroid_longitude IS NOT DISTINCT FROM last_c.pickup_centroid_longitude) THEN 'pickup_centroid_longitude' END, CASE WHEN NOT (first_c.pickup_community_area IS NOT DISTINCT FROM last_c.pickup_community_area) THEN 'pickup_community_area' END, CASE WHEN NOT (first_c.tips IS NOT DISTINCT FROM last_c.tips) THEN 'tips' END, CASE WHEN NOT (first_c.tolls IS NOT DISTINCT FROM last_c.tolls) THEN 'tolls' END, CASE WHEN NOT (first_c.trip_end_timestamp IS NOT DISTINCT FROM last_c.trip_end_timestamp) THEN 'trip_end_timestamp' END, CASE WHEN NOT (first_c.trip_miles IS NOT DISTINCT FROM last_c.trip_miles) THEN 'trip_miles' END, CASE WHEN NOT (first_c.trip_seconds IS NOT DISTINCT FROM last_c.trip_seconds) THEN 'trip_seconds' END, CASE WHEN NOT (first_c.trip_start_timestamp IS NOT DISTINCT FROM last_c.trip_start_timestamp) THEN 'trip_start_timestamp' END, CASE WHEN NOT (first_c.trip_total IS NOT DISTINCT FROM last_c.trip_total) THEN 'trip_total' END], lambda x: x IS NOT NULL) AS changed_columns,
  dates > 1 AS moved
FROM (
  SELECT trip_id, count(*) AS records, count(DISTINCT struct_pack(trip_start_timestamp := trip_start_timestamp, trip_end_timestamp := trip_end_timestamp, trip_seconds := trip_seconds, trip_miles := trip_miles, pickup_community_area := pickup_community_area, dropoff_community_area := dropoff_community_area, payment_type := payment_type, company := company, fare := fare, tips := tips, tolls := tolls, extras := extras, trip_total := trip_total, pickup_centroid_latitude := pickup_centroid_latitude, pickup_centroid_longitude := pickup_centroid_longitude, dropoff_centroid_latitude := dropoff_centroid_latitude, dropoff_centroid_longitude := dropoff_centroid_longitude)) AS versions,
         min(run_id) AS first_run, max(run_id) AS last_run,
         arg_min(struct_pack(trip_start_timestamp := trip_start_timestamp, trip_end_timestamp := trip_end_timestamp, trip_seconds := trip_seconds, trip_miles := trip_miles, pickup_community_area := pickup_community_area, dropoff_community_area := dropoff_community_area, payment_type := payment_type, company := company, fare := fare, tips := tips, tolls := tolls, extras := extras, trip_total := trip_total, pickup_centroid_latitude := pickup_centroid_latitude, pickup_centroid_longitude := pickup_centroid_longitude, dropoff_centroid_latitude := dropoff_centroid_latitude, dropoff_centroid_longitude := dropoff_centroid_longitude), struct_pack(a := run_id, b := page_offset, c := row_in_page, d := page_id)) AS first_c,
         arg_max(struct_pack(trip_start_timestamp := trip_start_timestamp, trip_end_timestamp := trip_end_timestamp, trip_seconds := trip_seconds, trip_miles := trip_miles, pickup_community_area := pickup_community_area, dropoff_community_area := dropoff_community_area, payment_type := payment_type, company := company, fare := fare, tips := tips, tolls := tolls, extras := extras, trip_total := trip_total, pickup_centroid_latitude := pickup_centroid_latitude, pickup_centroid_longitude := pickup_centroid_longitude, dropoff_centroid_latitude := dropoff_centroid_latitude, dropoff_centroid_longitude := dropoff_centroid_longitude), struct_pack(a := run_id, b := page_offset, c := row_in_page, d := page_id)) AS last_c,
         count(DISTINCT CAST(trip_start_timestamp AS DATE)) AS dates
  FROM (SELECT DISTINCT * FROM typed_records) t
  WHERE trip_id IS NOT NULL AND trip_id <> ''
  GROUP BY trip_id
  HAVING count(*) >= 2
) g
