-- with: staged_trips
SELECT * FROM stg_snapshot
UNION ALL
SELECT * FROM staged_trips WHERE trip_id NOT IN (SELECT trip_id FROM stg_snapshot)
