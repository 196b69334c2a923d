-- Per category: mean daily fact count of the last 30 active days against the first 30 of the last 60, and the change.
WITH daily AS (
    SELECT c.category_name, f.date_key, count(*) AS n_reviews
    FROM ({fact_reviews_incremental}) AS f
    JOIN ({dim_apps}) AS a ON f.app_key = a.app_key
    JOIN ({dim_categories}) AS c ON a.category_key = c.category_key
    GROUP BY c.category_name, f.date_key
), ranked AS (
    SELECT category_name, n_reviews,
           row_number() OVER (PARTITION BY category_name ORDER BY date_key DESC) AS pos,
           count(*) OVER (PARTITION BY category_name) AS n
    FROM daily
), figures AS (
    SELECT category_name,
           CAST(avg(n_reviews) FILTER (WHERE pos <= 30) AS DOUBLE) AS recent,
           CAST(avg(n_reviews) FILTER (WHERE pos > least(n, 60) - 30 AND pos <= least(n, 60)) AS DOUBLE) AS previous
    FROM ranked GROUP BY category_name
)
SELECT category_name, recent, previous,
       CASE WHEN previous > 0 THEN (recent - previous) / previous * 100 ELSE 0.0 END AS momentum
FROM figures
