-- with: staged_trips
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY trip_start_timestamp, trip_id) AS position, *
  FROM staged_trips WHERE trip_start_timestamp IS NOT NULL
) p WHERE position > 1000 AND position <= 11000
