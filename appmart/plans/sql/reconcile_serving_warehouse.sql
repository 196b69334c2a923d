-- Reviews of the dashboard and the warehouse by app and by what sets them apart.
WITH clean AS ({clean_reviews}), staged AS ({stg_reviews}), facts AS ({fact_reviews_full}), apps AS ({dim_apps}), judged AS (
    SELECT CASE WHEN c.score IS NOT NULL THEN c.app_id ELSE (SELECT s.app_id FROM staged AS s WHERE s.review_id = f.review_id) END AS app_id,
           CASE WHEN c.score = f.rating THEN 'same'
                WHEN c.score <> f.rating THEN 'rating_differs'
                WHEN c.score IS NULL AND f._source_file NOT IN (SELECT source_file FROM review_records) THEN 'from_batch'
                WHEN c.score IS NULL THEN 'first_copy_rejected'
                WHEN c.reviewId IS NULL THEN 'no_id'
                WHEN c.reviewId NOT IN (SELECT review_id FROM staged) THEN 'not_staged'
                WHEN c.reviewId NOT IN (SELECT review_id FROM staged WHERE app_id IN (SELECT app_id FROM apps)) THEN 'unknown_app'
                ELSE 'outside_calendar' END AS finding
    FROM clean AS c FULL JOIN facts AS f ON c.reviewId = f.review_id
)
SELECT app_id, finding, count(*) AS n_reviews FROM judged GROUP BY app_id, finding
