-- with: source_maxima
SELECT * FROM source_maxima
