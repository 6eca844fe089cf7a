-- with: source_maxima
SELECT b.dataset, b.start_bound, b.max_start AS source_max, coalesce(p.n, 0) AS pending_records,
       CAST(floor((epoch_us(b.max_start) - epoch_us(b.start_bound)) / 60000000) AS BIGINT) AS lag_minutes
FROM (
  SELECT s.dataset, m.max_start,
         CASE WHEN s.last_watermark_ts IS NOT NULL THEN s.last_watermark_ts ELSE m.max_start - INTERVAL 60 DAY END AS start_bound
  FROM ingestion_state s LEFT JOIN source_maxima m ON s.dataset = m.dataset
) b
LEFT JOIN (
  SELECT b2.dataset, count(*) AS n
  FROM (SELECT 'm7tq-4rcz' AS dataset, trip_start_timestamp AS st
        FROM (SELECT DISTINCT page_id, row_in_page, trip_start_timestamp FROM typed_records) r
        UNION ALL
        SELECT 'vx2e-9kbn', trip_start_timestamp FROM typed_lines) x
  JOIN (SELECT s.dataset, CASE WHEN s.last_watermark_ts IS NOT NULL THEN s.last_watermark_ts ELSE m.max_start - INTERVAL 60 DAY END AS bound
        FROM ingestion_state s LEFT JOIN source_maxima m ON s.dataset = m.dataset) b2
    ON x.dataset = b2.dataset AND x.st > b2.bound
  GROUP BY b2.dataset
) p ON p.dataset = b.dataset
WHERE b.start_bound IS NOT NULL
