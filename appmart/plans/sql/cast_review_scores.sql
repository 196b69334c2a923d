-- Score text as a number (NULL unless a finite decimal) and as the nearest integer, halves to even.
SELECT source_file, line_no, score AS score_text, score_number,
       try_cast(round_even(score_number, 0) AS INTEGER) AS rating
FROM (
    SELECT source_file, line_no, score,
           CASE WHEN regexp_full_match(score, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                THEN try_cast(trim(score) AS DOUBLE) END AS score_number
    FROM review_records
) AS s
