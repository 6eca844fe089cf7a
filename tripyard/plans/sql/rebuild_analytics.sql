-- with: daily_rows, zone_rows
SELECT 'fact_trips' AS table_name, (SELECT count(*) FROM fact_rows) AS row_count
UNION ALL SELECT 'daily_kpis', (SELECT count(*) FROM daily_rows)
UNION ALL SELECT 'hourly_kpis', (SELECT count(*) FROM (SELECT DISTINCT trip_date, trip_hour FROM fact_rows) h)
UNION ALL SELECT 'payment_kpis', (SELECT count(*) FROM (SELECT DISTINCT trip_date, coalesce(payment_type, 'Unknown') FROM fact_rows) p)
UNION ALL SELECT 'zone_kpis', (SELECT count(*) FROM zone_rows)
