-- Review records failing validation, with the first failing rule.
SELECT source_file, line_no,
       CASE WHEN reviewId IS NULL THEN 'missing_review_id'
            WHEN app_id IS NULL THEN 'missing_app_id'
            WHEN rating IS NULL OR rating < 1 OR rating > 5 THEN 'bad_rating'
            WHEN reviewed_at IS NULL THEN 'bad_time'
            ELSE 'too_old' END AS reason,
       score AS raw_score, "at" AS raw_at
FROM (
    SELECT source_file, line_no, reviewId, app_id, score, "at",
           try_cast(round_even(CASE WHEN regexp_full_match(score, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                                    THEN try_cast(trim(score) AS DOUBLE) END, 0) AS INTEGER) AS rating,
           {review_time} AS reviewed_at
    FROM review_records
) AS t
WHERE NOT (reviewId IS NOT NULL AND app_id IS NOT NULL AND coalesce(rating BETWEEN 1 AND 5, false)
           AND reviewed_at IS NOT NULL AND reviewed_at >= TIMESTAMP '2015-01-01 00:00:00')
