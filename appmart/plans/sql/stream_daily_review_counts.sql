-- Per review day of the staged reviews: count and rounded mean rating.
SELECT CAST(reviewed_at AS DATE) AS day, count(*) AS n_reviews,
       round_even(avg(rating) * 100, 0) / 100 AS avg_rating
FROM ({stg_reviews}) AS s
GROUP BY 1
