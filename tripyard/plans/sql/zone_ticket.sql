-- with: zone_rows
SELECT zone_type, community_area, trips, revenue_total,
  CASE WHEN trips > 0 THEN CAST(sign(rev_c) * ((2 * abs(rev_c) * 100 + trips) // (2 * trips)) AS DECIMAL(38,0)) * 0.0001 END::DECIMAL(18,4) AS ticket
FROM (SELECT zone_type, community_area, CAST(sum(trips) AS BIGINT) AS trips, CAST(sum(revenue_total) AS DECIMAL(18,2)) AS revenue_total,
             CAST(sum(revenue_total) * 100 AS HUGEINT) AS rev_c
      FROM zone_rows GROUP BY 1, 2) g
