-- with: fact_rows
SELECT payment_type, trips, tips_total, revenue_total,
  CASE WHEN rev_c > 0 THEN CAST(sign(tips_c) * ((2 * abs(tips_c) * 1000000 + rev_c) // (2 * rev_c)) AS DECIMAL(38,0)) * 0.000001 END::DECIMAL(18,6) AS tip_rate,
  CASE WHEN trips > 0 THEN CAST(((2 * CAST(tipped AS HUGEINT) * 1000000 + trips) // (2 * trips)) AS DECIMAL(38,0)) * 0.000001 END::DECIMAL(18,6) AS tipped_share
FROM (SELECT coalesce(payment_type, 'Unknown') AS payment_type, count(*) AS trips,
             CAST(sum(tips) AS DECIMAL(18,2)) AS tips_total, CAST(sum(trip_total) AS DECIMAL(18,2)) AS revenue_total,
             CAST(sum(tips) * 100 AS HUGEINT) AS tips_c, CAST(sum(trip_total) * 100 AS HUGEINT) AS rev_c,
             count(*) FILTER (WHERE tips > 0) AS tipped
      FROM fact_rows GROUP BY 1) g
