-- Per category and calendar month with facts: count and rounded mean rating.
SELECT c.category_name, d.year_month, count(*) AS n_reviews, round_even(avg(f.rating) * 100, 0) / 100 AS avg_rating
FROM ({fact_reviews_incremental}) AS f
JOIN ({dim_apps}) AS a ON f.app_key = a.app_key
JOIN ({dim_categories}) AS c ON a.category_key = c.category_key
JOIN ({dim_date}) AS d ON f.date_key = d.date_key
GROUP BY c.category_name, d.year_month
