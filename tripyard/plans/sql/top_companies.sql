-- with: fact_rows
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY revenue_total DESC NULLS LAST, company ASC) AS INTEGER) AS rank,
         company, revenue_total, trips
  FROM (SELECT coalesce(company, 'Unknown') AS company, CAST(sum(trip_total) AS DECIMAL(18,2)) AS revenue_total, count(*) AS trips
        FROM fact_rows GROUP BY 1) g
) r WHERE rank <= 10
