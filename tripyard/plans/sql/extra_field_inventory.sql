SELECT 'trip_records' AS source, k AS field_name, count(*) AS occurrences
FROM (SELECT DISTINCT page_id, row_in_page, extra_fields FROM trip_records
      WHERE CASE WHEN json_valid(extra_fields) THEN json_type(extra_fields) = 'OBJECT' ELSE false END) r,
     unnest(list_distinct(json_keys(extra_fields))) t(k)
GROUP BY 1, 2
UNION ALL
SELECT 'trip_lines', k, count(*)
FROM (SELECT line FROM trip_lines WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END) l,
     unnest(list_distinct(json_keys(line))) t(k)
WHERE k NOT IN ('trip_id', 'trip_start_timestamp', 'trip_end_timestamp', 'trip_seconds', 'trip_miles',
                'pickup_community_area', 'dropoff_community_area', 'payment_type', 'company', 'fare', 'tips',
                'tolls', 'extras', 'trip_total', 'pickup_centroid_latitude', 'pickup_centroid_longitude',
                'dropoff_centroid_latitude', 'dropoff_centroid_longitude')
GROUP BY 1, 2
