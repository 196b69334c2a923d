-- Per reviewed app: review count, rounded mean, rounded low share, first and last review, title.
SELECT k.app_id, a.title, k.num_reviews,
       round_even(k.mean * 100, 0) / 100 AS avg_rating,
       CASE WHEN k.num_reviews > 0 THEN round_even(k.low / k.num_reviews * 100 * 100, 0) / 100 END AS pct_low_ratings,
       k.first_review_date, k.last_review_date
FROM (
    SELECT app_id, count(reviewId) AS num_reviews, avg(score) AS mean,
           count(*) FILTER (WHERE score <= 2) AS low, min("at") AS first_review_date, max("at") AS last_review_date
    FROM ({clean_reviews}) AS c
    WHERE app_id IS NOT NULL
    GROUP BY app_id
) AS k LEFT JOIN ({clean_apps}) AS a ON k.app_id = a.appId
