-- Row counts of the landing catalogue, of all landed reviews, and of landed reviews per file.
SELECT 'apps_catalog' AS table_name, CAST(NULL AS VARCHAR) AS source_file, count(*) AS n_rows FROM ({landing_catalog}) AS c
UNION ALL
SELECT 'apps_reviews', NULL, count(*) FROM ({land_review_batches}) AS r
UNION ALL
SELECT 'apps_reviews', _source_file, count(*) FROM ({land_review_batches}) AS r GROUP BY _source_file
