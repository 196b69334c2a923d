-- Per category with facts: distinct apps, facts, rounded mean rating and rounded low share.
SELECT c.category_name, count(DISTINCT f.app_key) AS n_apps, count(*) AS n_reviews,
       round_even(avg(f.rating) * 100, 0) / 100 AS avg_rating,
       round_even(100 * (count(*) FILTER (WHERE f.rating <= 2) / count(*)) * 100, 0) / 100 AS pct_low
FROM ({fact_reviews_incremental}) AS f
JOIN ({dim_apps}) AS a ON f.app_key = a.app_key
JOIN ({dim_categories}) AS c ON a.category_key = c.category_key
GROUP BY c.category_name
