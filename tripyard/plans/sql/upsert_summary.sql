-- with: staged_trips
SELECT o.outcome, coalesce(c.rows, 0) AS rows
FROM (VALUES ('inserted'), ('updated'), ('rewritten'), ('untouched'), ('set_aside')) o(outcome)
LEFT JOIN (
  SELECT CASE WHEN s.trip_id IS NULL THEN 'inserted' WHEN n.trip_id IS NULL THEN 'untouched'
              WHEN (n.trip_start_timestamp IS NOT DISTINCT FROM s.trip_start_timestamp
                AND n.trip_end_timestamp IS NOT DISTINCT FROM s.trip_end_timestamp
                AND n.trip_seconds IS NOT DISTINCT FROM s.trip_seconds
                AND n.trip_miles IS NOT DISTINCT FROM s.trip_miles
                AND n.pickup_community_area IS NOT DISTINCT FROM s.pickup_community_area
                AND n.dropoff_community_area IS NOT DISTINCT FROM s.dropoff_community_area
                AND n.payment_type IS NOT DISTINCT FROM s.payment_type
                AND n.company IS NOT DISTINCT FROM s.company
                AND n.fare IS NOT DISTINCT FROM s.fare
                AND n.tips IS NOT DISTINCT FROM s.tips
                AND n.tolls IS NOT DISTINCT FROM s.tolls
                AND n.extras IS NOT DISTINCT FROM s.extras
                AND n.trip_total IS NOT DISTINCT FROM s.trip_total
                AND n.pickup_centroid_latitude IS NOT DISTINCT FROM s.pickup_centroid_latitude
                AND n.pickup_centroid_longitude IS NOT DISTINCT FROM s.pickup_centroid_longitude
                AND n.dropoff_centroid_latitude IS NOT DISTINCT FROM s.dropoff_centroid_latitude
                AND n.dropoff_centroid_longitude IS NOT DISTINCT FROM s.dropoff_centroid_longitude) THEN 'rewritten' ELSE 'updated' END AS outcome,
         count(*) AS rows
  FROM staged_trips n FULL OUTER JOIN stg_snapshot s ON n.trip_id = s.trip_id
  GROUP BY 1
  UNION ALL
  SELECT 'set_aside', count(*) FROM trip_records WHERE trip_id IS NULL OR trip_id = ''
) c ON o.outcome = c.outcome
