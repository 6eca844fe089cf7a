-- Archive lines with `valid` (one JSON object) and the 18 source fields as text.
SELECT line_id, run_id, since_date, page_offset, line_no, valid,
  json_extract_string(CASE WHEN valid THEN line ELSE '{}' END, '$.trip_id') AS trip_id,
  json_extract_string(CASE WHEN valid THEN line ELSE '{}' END, '$.trip_start_timestamp') AS trip_start_timestamp,
  json_extract_string(CASE WHEN valid THEN line ELSE '{}' END, '$.trip_end_timestamp') AS trip_end_timestamp,
  json_extract_string(CASE WHEN valid THEN line ELSE '{}' END, '$.trip_seconds') AS trip_seconds,
  json_extract_string(CASE WHEN valid THEN line ELSE '{}' END, '$.trip_miles') AS trip_miles,
  json_extract_string(CASE WHEN valid THEN line ELSE '{}' END, '$.pickup_community_area') AS pickup_community_area,
  json_extract_string(CASE WHEN valid THEN line ELSE '{}' END, '$.dropoff_community_area') AS dropoff_community_area,
  json_extract_string(CASE WHEN valid THEN line ELSE '{}' END, '$.payment_type') AS payment_type,
  json_extract_string(CASE WHEN valid THEN line ELSE '{}' END, '$.company') AS company,
  json_extract_string(CASE WHEN valid THEN line ELSE '{}' END, '$.fare') AS fare,
  json_extract_string(CASE WHEN valid THEN line ELSE '{}' END, '$.tips') AS tips,
  json_extract_string(CASE WHEN valid THEN line ELSE '{}' END, '$.tolls') AS tolls,
  json_extract_string(CASE WHEN valid THEN line ELSE '{}' END, '$.extras') AS extras,
  json_extract_string(CASE WHEN valid THEN line ELSE '{}' END, '$.trip_total') AS trip_total,
  json_extract_string(CASE WHEN valid THEN line ELSE '{}' END, '$.pickup_centroid_latitude') AS pickup_centroid_latitude,
  json_extract_string(CASE WHEN valid THEN line ELSE '{}' END, '$.pickup_centroid_longitude') AS pickup_centroid_longitude,
  json_extract_string(CASE WHEN valid THEN line ELSE '{}' END, '$.dropoff_centroid_latitude') AS dropoff_centroid_latitude,
  json_extract_string(CASE WHEN valid THEN line ELSE '{}' END, '$.dropoff_centroid_longitude') AS dropoff_centroid_longitude
FROM (SELECT *, CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS valid FROM trip_lines) l
