-- with: zone_rows
SELECT * FROM zone_rows
