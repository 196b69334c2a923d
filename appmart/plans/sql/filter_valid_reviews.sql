-- Review records with ids, a rating of 1 to 5 and a time on or after 2015-01-01.
SELECT source_file, line_no, reviewId, app_id, rating, reviewed_at
FROM (
    SELECT source_file, line_no, reviewId, app_id,
           try_cast(round_even(CASE WHEN regexp_full_match(score, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                                    THEN try_cast(trim(score) AS DOUBLE) END, 0) AS INTEGER) AS rating,
           {review_time} AS reviewed_at
    FROM review_records
) AS t
WHERE reviewId IS NOT NULL AND app_id IS NOT NULL AND rating BETWEEN 1 AND 5
  AND reviewed_at IS NOT NULL AND reviewed_at >= TIMESTAMP '2015-01-01 00:00:00'
