SELECT column_name, normalized, variant, records FROM (
  SELECT column_name, variant, count(*) AS records,
         lower(regexp_replace(regexp_replace(variant, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS normalized
  FROM (
    SELECT 'payment_type' AS column_name, payment_type AS variant FROM (SELECT DISTINCT page_id, row_in_page, payment_type, company FROM trip_records) d WHERE payment_type IS NOT NULL
    UNION ALL
    SELECT 'company', company FROM (SELECT DISTINCT page_id, row_in_page, payment_type, company FROM trip_records) d WHERE company IS NOT NULL
  ) l
  GROUP BY 1, 2
) c
QUALIFY count(*) OVER (PARTITION BY column_name, normalized) >= 2
