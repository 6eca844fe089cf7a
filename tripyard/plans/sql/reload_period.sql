-- with: staged_trips, typed_records
-- The incremental load, then every trip with a record that starts in April takes its staged row.
WITH
batch AS (
  SELECT * EXCLUDE (run_id, page_id, page_offset, row_in_page, fetched_at),
         (SELECT max(fetched_at) FROM trip_records) AS ingested_at, CAST(NULL AS VARCHAR) AS source_hash
  FROM typed_records
  WHERE trip_id <> '' AND trip_start_timestamp > (SELECT last_watermark_ts FROM ingestion_state WHERE dataset = 'm7tq-4rcz')
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY run_id DESC, page_offset DESC, row_in_page DESC, page_id DESC) = 1
), april AS (
  SELECT DISTINCT trip_id FROM typed_records
  WHERE trip_id <> '' AND CAST(trip_start_timestamp AS DATE) BETWEEN DATE '2026-04-01' AND DATE '2026-04-30'
)
SELECT * FROM staged_trips WHERE trip_id IN (FROM april)
UNION ALL
SELECT * FROM batch WHERE trip_id NOT IN (FROM april)
UNION ALL
SELECT * FROM stg_snapshot WHERE trip_id NOT IN (FROM april) AND trip_id NOT IN (SELECT trip_id FROM batch)
