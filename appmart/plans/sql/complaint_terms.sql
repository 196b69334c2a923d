-- Per app, the ten words that stand in more low-rated reviews than an even spread would give.
WITH reviews AS (
    SELECT app_id, rating <= 2 AS low,
           list_distinct(regexp_extract_all(lower(review_text), '[\p{{L}}\p{{M}}]+')) AS words
    FROM ({stg_reviews}) AS s
), totals AS (
    SELECT app_id, count(*) AS n, count(*) FILTER (low) AS l FROM reviews GROUP BY app_id
), counted AS (
    SELECT app_id, word, count(*) AS n_reviews, count(*) FILTER (low) AS n_low
    FROM (SELECT app_id, low, unnest(words) AS word FROM reviews) AS w
    GROUP BY app_id, word
), ranked AS (
    SELECT c.*, n, l,
           row_number() OVER (PARTITION BY app_id ORDER BY n_low * n - n_reviews * l DESC, n_low DESC, word) AS term_rank
    FROM counted AS c JOIN totals USING (app_id)
    WHERE n_low * n > n_reviews * l
)
SELECT app_id, term_rank, word, n_reviews, n_low, n_low - CAST(n_reviews AS DOUBLE) * l / n AS excess
FROM ranked WHERE term_rank <= 10
