-- Per app: low ratings, reviews with an id, rounded share.
SELECT app_id, low_count, num_reviews,
       CASE WHEN num_reviews > 0 THEN round_even(low_count / num_reviews * 100 * 100, 0) / 100 END AS pct_low_ratings
FROM (
    SELECT app_id, count(*) FILTER (WHERE score <= 2) AS low_count, count(reviewId) AS num_reviews
    FROM ({clean_reviews}) AS c WHERE app_id IS NOT NULL GROUP BY app_id
) AS k
