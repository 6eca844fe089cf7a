-- with: typed_records
SELECT DISTINCT page_id, row_in_page, trip_start_timestamp, trip_end_timestamp FROM typed_records
