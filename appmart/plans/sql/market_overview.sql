-- Reviewed apps, total reviews and the plain mean of the rounded app ratings.
SELECT count(*) AS n_apps, CAST(sum(num_reviews) AS BIGINT) AS total_reviews, avg(avg_rating) AS mean_app_rating
FROM ({app_kpis}) AS k
