-- Interpolated median review count of apps with 10+ reviews and the fixed rating line.
SELECT CAST(median(num_reviews) AS DOUBLE) AS median_reviews, CAST(4.0 AS DOUBLE) AS rating_threshold
FROM ({app_kpis}) AS k WHERE num_reviews >= 10
