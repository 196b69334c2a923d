-- Apps with 10+ reviews and over 40% low ratings: their count and the worst two.
WITH q AS (SELECT * FROM ({app_kpis}) AS k WHERE num_reviews >= 10 AND pct_low_ratings > 40),
n AS (SELECT count(*) AS c FROM q)
SELECT CAST(row_number() OVER (ORDER BY pct_low_ratings DESC, app_id) AS INTEGER) AS rank, app_id,
       substring(split_part(title, ':', 1), 1, 30) AS label, pct_low_ratings, n.c AS n_qualifying
FROM q, n ORDER BY pct_low_ratings DESC, app_id LIMIT 2
