-- with: typed_records, typed_lines
-- Newest typed start per dataset; no row for a dataset without one.
SELECT 'm7tq-4rcz' AS dataset, max(trip_start_timestamp) AS max_start FROM typed_records HAVING max(trip_start_timestamp) IS NOT NULL
UNION ALL
SELECT 'vx2e-9kbn', max(trip_start_timestamp) FROM typed_lines HAVING max(trip_start_timestamp) IS NOT NULL
