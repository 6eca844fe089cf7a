-- with: fact_rows
SELECT rank, company, revenue_total,
  CASE WHEN tot > 0 AND rev_c IS NOT NULL THEN CAST(sign(rev_c) * ((2 * abs(rev_c) * 1000000 + tot) // (2 * tot)) AS DECIMAL(38,0)) * 0.000001 END::DECIMAL(18,6) AS share,
  CASE WHEN tot > 0 AND rev_c IS NOT NULL THEN CAST(sign(cum) * ((2 * abs(cum) * 1000000 + tot) // (2 * tot)) AS DECIMAL(38,0)) * 0.000001 END::DECIMAL(18,6) AS cumulative_share
FROM (
  SELECT CAST(row_number() OVER (ORDER BY revenue_total DESC NULLS LAST, company ASC) AS INTEGER) AS rank,
         company, revenue_total, rev_c,
         sum(rev_c) OVER (ORDER BY revenue_total DESC NULLS LAST, company ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         sum(rev_c) OVER () AS tot
  FROM (SELECT coalesce(company, 'Unknown') AS company, CAST(sum(trip_total) AS DECIMAL(18,2)) AS revenue_total,
               CAST(sum(trip_total) * 100 AS HUGEINT) AS rev_c
        FROM fact_rows GROUP BY 1) g
) r
