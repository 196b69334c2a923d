-- Apps with 20+ reviews rated 4.2 or better: their count and the best three.
WITH q AS (SELECT * FROM ({app_kpis}) AS k WHERE num_reviews >= 20 AND avg_rating >= 4.2),
n AS (SELECT count(*) AS c FROM q)
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, app_id) AS INTEGER) AS rank, app_id,
       substring(split_part(title, ':', 1), 1, 30) AS label, avg_rating, n.c AS n_qualifying
FROM q, n ORDER BY avg_rating DESC, app_id LIMIT 3
