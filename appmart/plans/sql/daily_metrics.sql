-- Per day with reviews: count of reviews with an id and rounded mean score.
SELECT CAST("at" AS DATE) AS date, count(reviewId) AS daily_review_count,
       round_even(avg(score) * 100, 0) / 100 AS daily_avg_rating
FROM ({clean_reviews}) AS c
GROUP BY 1
