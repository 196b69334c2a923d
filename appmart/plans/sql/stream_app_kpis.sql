-- Per app of the staged reviews: count, rounded mean, rounded low share, first and last time, staged app name.
SELECT k.app_id, a.app_name, k.n_reviews, k.avg_rating, k.pct_low, k.first_at, k.last_at
FROM (
    SELECT app_id, count(*) AS n_reviews, round_even(avg(rating) * 100, 0) / 100 AS avg_rating,
           round_even(100 * (count(*) FILTER (WHERE rating <= 2) / count(*)) * 100, 0) / 100 AS pct_low,
           min(reviewed_at) AS first_at, max(reviewed_at) AS last_at
    FROM ({stg_reviews}) AS s GROUP BY app_id
) AS k LEFT JOIN ({stg_apps}) AS a ON k.app_id = a.app_id
