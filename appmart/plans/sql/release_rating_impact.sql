-- Releases named by staged reviews of the review files, compared with the release before.
WITH kept AS (
    SELECT s.app_id, s.rating, s.reviewed_at,
           regexp_replace(r.reviewCreatedVersion, '^[\p{{Zs}}]+|[\p{{Zs}}]+$', '', 'g') AS version,
           row_number() OVER (PARTITION BY s.review_id ORDER BY r.line_no) AS line
    FROM ({stg_reviews}) AS s
    JOIN ({filter_valid_reviews}) AS v ON v.source_file = s._source_file AND v.reviewId = s.review_id
    JOIN review_records AS r ON r.source_file = v.source_file AND r.line_no = v.line_no
), releases AS (
    SELECT app_id, version, min(reviewed_at) AS first_reviewed_at, count(*) AS n_reviews,
           round_even(avg(rating) * 100, 0) / 100 AS avg_rating
    FROM kept WHERE line = 1 AND version <> '' GROUP BY app_id, version
)
SELECT *, lag(version) OVER w AS previous_version,
       round_even((avg_rating - lag(avg_rating) OVER w) * 100, 0) / 100 AS rating_change
FROM releases
WINDOW w AS (PARTITION BY app_id ORDER BY first_reviewed_at, version)
