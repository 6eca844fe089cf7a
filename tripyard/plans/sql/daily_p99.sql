-- with: p99_rows
SELECT * FROM p99_rows
