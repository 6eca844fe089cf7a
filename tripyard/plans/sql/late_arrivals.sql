-- with: typed_records
SELECT run_id, count(*) AS late_records, count(DISTINCT trip_id) AS late_trips,
       min(trip_start_timestamp) AS oldest_start, max(trip_start_timestamp) AS newest_start
FROM (SELECT DISTINCT page_id, row_in_page, run_id, trip_id, fetched_at, trip_start_timestamp FROM typed_records) r,
     (SELECT last_watermark_ts AS wm, last_run_at AS lr FROM ingestion_state WHERE dataset = 'm7tq-4rcz') s
WHERE r.fetched_at > s.lr AND r.trip_start_timestamp IS NOT NULL AND r.trip_start_timestamp <= s.wm
GROUP BY run_id
