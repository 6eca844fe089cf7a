-- with: fact_rows
SELECT trip_date AS dt,
  CAST(sum(fare) AS DECIMAL(18,2)) AS fare_total, CAST(sum(tips) AS DECIMAL(18,2)) AS tips_total,
  CAST(sum(tolls) AS DECIMAL(18,2)) AS tolls_total, CAST(sum(extras) AS DECIMAL(18,2)) AS extras_total,
  CAST(sum(trip_total) AS DECIMAL(18,2)) AS revenue_total,
  count(*) FILTER (WHERE fare IS NOT NULL AND tips IS NOT NULL AND tolls IS NOT NULL AND extras IS NOT NULL AND trip_total IS NOT NULL
                   AND trip_total <> fare + tips + tolls + extras) AS mismatched_trips,
  count(*) FILTER (WHERE fare IS NULL OR tips IS NULL OR tolls IS NULL OR extras IS NULL OR trip_total IS NULL) AS incomplete_trips
FROM fact_rows GROUP BY 1
