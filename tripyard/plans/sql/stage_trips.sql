-- with: staged_trips
SELECT * FROM staged_trips
