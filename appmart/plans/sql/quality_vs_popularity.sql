-- Apps with ten or more reviews: label, volume, rating, low share and bubble size.
SELECT app_id, substring(split_part(title, ':', 1), 1, 12) AS label, num_reviews, avg_rating, pct_low_ratings,
       CAST(1.2 AS DOUBLE) * num_reviews AS bubble_size
FROM ({app_kpis}) AS k
WHERE num_reviews >= 10
