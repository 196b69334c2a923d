-- The five apps with 10+ reviews and the highest low-rating share.
SELECT CAST(row_number() OVER (ORDER BY pct_low_ratings DESC, app_id) AS INTEGER) AS rank, app_id,
       substring(split_part(title, ':', 1), 1, 20) AS label, pct_low_ratings, num_reviews
FROM ({app_kpis}) AS k WHERE num_reviews >= 10
ORDER BY pct_low_ratings DESC, app_id LIMIT 5
