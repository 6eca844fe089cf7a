-- with: zone_rows
SELECT zone_type, rank, community_area, trips, revenue_total FROM (
  SELECT zone_type, CAST(row_number() OVER (PARTITION BY zone_type ORDER BY trips DESC, community_area ASC) AS INTEGER) AS rank,
         community_area, trips, revenue_total
  FROM (SELECT zone_type, community_area, CAST(sum(trips) AS BIGINT) AS trips, CAST(sum(revenue_total) AS DECIMAL(18,2)) AS revenue_total
        FROM zone_rows GROUP BY 1, 2) g
) r WHERE rank <= 10
