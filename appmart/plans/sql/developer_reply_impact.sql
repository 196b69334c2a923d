-- First and last copies of the valid reviews, by app and by whether the last copy has an answer.
WITH valid AS (
    SELECT r.*, v.rating, v.reviewed_at
    FROM ({filter_valid_reviews}) AS v
    JOIN review_records AS r ON r.source_file = v.source_file AND r.line_no = v.line_no
), copies AS (
    SELECT *, row_number() OVER (PARTITION BY reviewId ORDER BY file_time, source_file, line_no) AS from_start,
           row_number() OVER (PARTITION BY reviewId ORDER BY file_time DESC, source_file DESC, line_no DESC) AS from_end,
           min(source_file) OVER (PARTITION BY reviewId) <> max(source_file) OVER (PARTITION BY reviewId) AS resent
    FROM valid
), reviews AS (
    SELECT l.app_id, l.resent, f.rating AS first_rating, l.rating AS last_rating, l.reviewed_at, l.repliedAt,
           coalesce(regexp_matches(l.replyContent, '[^\s\p{{Z}}]'), false) AS answered
    FROM copies AS l JOIN copies AS f ON f.reviewId = l.reviewId AND f.from_start = 1
    WHERE l.from_end = 1
), replied AS (
    SELECT *, CASE WHEN answered THEN epoch({reply_time} - reviewed_at) / 3600 END AS hours FROM reviews
)
SELECT app_id, answered, count(*) AS n_reviews, count(*) FILTER (resent) AS n_resent,
       round_even(avg(first_rating) FILTER (resent) * 100, 0) / 100 AS first_rating,
       round_even(avg(last_rating) FILTER (resent) * 100, 0) / 100 AS last_rating,
       median(hours) AS median_reply_hours
FROM replied GROUP BY app_id, answered
