-- Clean reviews: typed rows with a time, first row per reviewId in file order, scores 1..5, app title looked up.
WITH typed AS (
    SELECT file_time, source_file, line_no, app_id, reviewId,
           coalesce(userName, 'Anonymous') AS userName,
           coalesce(CASE WHEN regexp_full_match(score, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                         THEN try_cast(trim(score) AS DOUBLE) END, 0.0) AS score,
           coalesce(content, '') AS content,
           coalesce(try_cast(trunc(CASE WHEN regexp_full_match(thumbsUpCount, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                         THEN try_cast(trim(thumbsUpCount) AS DOUBLE) END) AS BIGINT), 0) AS thumbsUpCount,
           {review_time} AS "at"
    FROM review_records
), firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY reviewId ORDER BY file_time, source_file, line_no) AS rn
        FROM typed WHERE "at" IS NOT NULL
    ) AS t WHERE rn = 1 AND score BETWEEN 1 AND 5
)
SELECT r.app_id, coalesce(a.title, 'Unknown') AS app_name, r.reviewId, r.userName, r.score, r.content,
       r.thumbsUpCount, r."at"
FROM firsts AS r LEFT JOIN ({clean_apps}) AS a ON r.app_id = a.appId
