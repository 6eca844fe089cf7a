-- with: typed_records
SELECT DISTINCT page_id, row_in_page, run_id, trip_id, trip_start_timestamp FROM typed_records
WHERE trip_start_timestamp > (SELECT last_watermark_ts FROM ingestion_state WHERE dataset = 'm7tq-4rcz')
