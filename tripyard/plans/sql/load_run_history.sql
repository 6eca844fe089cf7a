-- with: typed_records, typed_lines
-- Each run's records against the watermark of the finished runs before it.
WITH recs AS (
  SELECT 'm7tq-4rcz' AS dataset, run_id, trip_start_timestamp AS st
  FROM (SELECT DISTINCT page_id, row_in_page, run_id, trip_start_timestamp FROM typed_records) r
  UNION ALL
  SELECT 'vx2e-9kbn', run_id, trip_start_timestamp FROM typed_lines
), log AS (
  SELECT d.dataset, r.run_id, r.finished_at,
         (SELECT max(x.st) FROM recs x WHERE x.dataset = d.dataset AND x.run_id = r.run_id) AS newest,
         (SELECT max(x.st) FROM recs x JOIN load_runs e ON e.run_id = x.run_id
          WHERE x.dataset = d.dataset AND x.run_id < r.run_id AND e.finished_at IS NOT NULL) AS before
  FROM load_runs r, (VALUES ('m7tq-4rcz'), ('vx2e-9kbn')) d(dataset)
), left_behind AS (SELECT *, CASE WHEN finished_at IS NULL THEN before ELSE greatest(before, newest) END AS after FROM log)
SELECT l.dataset, l.run_id,
       (SELECT count(*) FROM recs x WHERE x.dataset = l.dataset AND x.run_id = l.run_id) AS fetched_records,
       (SELECT count(*) FROM recs x WHERE x.dataset = l.dataset AND x.run_id = l.run_id
        AND x.st > coalesce(l.before, l.newest - INTERVAL 60 DAY)) AS batch_records,
       after AS watermark_after,
       CAST(floor((epoch_us(finished_at) - epoch_us(after)) / 60000000) AS BIGINT) AS lag_minutes
FROM left_behind l
