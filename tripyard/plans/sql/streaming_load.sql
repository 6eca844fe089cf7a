-- with: merged_staging
SELECT * FROM merged_staging
