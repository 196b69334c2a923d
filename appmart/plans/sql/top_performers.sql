-- The five best-rated apps with 20+ reviews.
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, app_id) AS INTEGER) AS rank, app_id,
       substring(split_part(title, ':', 1), 1, 20) AS label, avg_rating, num_reviews
FROM ({app_kpis}) AS k WHERE num_reviews >= 20
ORDER BY avg_rating DESC, app_id LIMIT 5
