SELECT dataset, last_watermark_ts, last_run_at, status, notes FROM ingestion_state
UNION ALL
SELECT d, NULL, NULL, NULL, NULL FROM (VALUES ('m7tq-4rcz'), ('vx2e-9kbn'), ('p5rt-0new')) v(d)
WHERE d NOT IN (SELECT dataset FROM ingestion_state)
