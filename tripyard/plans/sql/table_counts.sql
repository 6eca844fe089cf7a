-- with: daily_rows
SELECT 'fact_trips' AS table_name, (SELECT count(*) FROM fact_rows) AS row_count
UNION ALL
SELECT 'daily_kpis', (SELECT count(*) FROM daily_rows)
