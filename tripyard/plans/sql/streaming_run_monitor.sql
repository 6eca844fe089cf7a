-- with: record_pairs
SELECT run_id, count(*) AS records,
       count(*) FILTER (WHERE r_trip_id IS NULL OR r_trip_id = '') AS keyless,
       count(*) FILTER (WHERE r_trip_start_timestamp IS NOT NULL AND t_trip_start_timestamp IS NULL) AS bad_start,
       count(DISTINCT CASE WHEN r_trip_id <> '' THEN r_trip_id END) AS trips,
       min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM record_pairs
GROUP BY run_id
