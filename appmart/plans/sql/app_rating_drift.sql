-- Per staged app with staged reviews: rounded catalogue rating, rounded mean review rating, their difference.
SELECT a.app_id, a.app_name, r.n_reviews,
       round_even(a.catalog_rating * 100, 0) / 100 AS catalog_rating,
       r.review_rating,
       round_even((r.review_rating - round_even(a.catalog_rating * 100, 0) / 100) * 100, 0) / 100 AS drift
FROM ({stg_apps}) AS a
JOIN (
    SELECT app_id, count(*) AS n_reviews, round_even(avg(rating) * 100, 0) / 100 AS review_rating
    FROM ({stg_reviews}) AS s GROUP BY app_id
) AS r ON a.app_id = r.app_id
