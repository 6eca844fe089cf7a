-- with: source_maxima
SELECT s.dataset,
       CASE WHEN s.last_watermark_ts IS NOT NULL THEN s.last_watermark_ts ELSE m.max_start - INTERVAL 60 DAY END AS start_bound,
       s.last_watermark_ts IS NOT NULL AS from_watermark
FROM ingestion_state s LEFT JOIN source_maxima m ON s.dataset = m.dataset
