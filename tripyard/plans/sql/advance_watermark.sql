-- with: typed_records
SELECT dataset,
  CASE WHEN dataset = 'm7tq-4rcz' AND b.mx IS NOT NULL THEN greatest(last_watermark_ts, b.mx) ELSE last_watermark_ts END AS last_watermark_ts,
  CASE WHEN dataset = 'm7tq-4rcz' AND b.mx IS NOT NULL THEN (SELECT max(fetched_at) FROM trip_records) ELSE last_run_at END AS last_run_at,
  CASE WHEN dataset = 'm7tq-4rcz' AND b.mx IS NOT NULL THEN 'ok' ELSE status END AS status,
  notes
FROM ingestion_state,
     (SELECT max(trip_start_timestamp) AS mx FROM typed_records
      WHERE trip_start_timestamp > (SELECT last_watermark_ts FROM ingestion_state WHERE dataset = 'm7tq-4rcz')) b
