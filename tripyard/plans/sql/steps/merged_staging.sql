-- with: staged_trips
-- Stored staging after the upsert: staged rows replace stored ones, other stored rows stay.
SELECT * FROM staged_trips
UNION ALL
SELECT s.* FROM stg_snapshot s WHERE s.trip_id NOT IN (SELECT trip_id FROM staged_trips)
