-- with: line_fields
SELECT line_id, run_id, CASE WHEN NOT valid THEN 'invalid_json' ELSE 'missing_key' END AS reason
FROM line_fields
WHERE NOT valid OR trip_id IS NULL OR trip_id = ''
