-- with: typed_records
SELECT CAST(floor(date_diff('second', trip_start_timestamp, fetched_at) / 86400) AS INTEGER) AS delay_days,
       count(*) AS records, count(DISTINCT CASE WHEN trip_id <> '' THEN trip_id END) AS trips
FROM (SELECT DISTINCT page_id, row_in_page, trip_id, fetched_at, trip_start_timestamp FROM typed_records) r
WHERE trip_start_timestamp IS NOT NULL
GROUP BY 1
