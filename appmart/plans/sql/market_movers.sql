-- Ratings gained per day between the first and the last run in which an app has a rating count.
WITH typed AS (
    SELECT scraped_at, source_file, record_no, regexp_replace(appId, '^[\p{{Zs}}]+|[\p{{Zs}}]+$', '', 'g') AS app_id,
           coalesce(regexp_replace(genre, '^[\p{{Zs}}]+|[\p{{Zs}}]+$', '', 'g'), 'Unknown') AS category_name,
           try_cast(round_even(CASE WHEN regexp_full_match(ratings, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                THEN try_cast(trim(ratings) AS DOUBLE) END, 0) AS INTEGER) AS ratings_count
    FROM app_records WHERE appId IS NOT NULL
), staged AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY scraped_at, app_id ORDER BY source_file, record_no) AS copy FROM typed
    ) AS t WHERE copy = 1 AND ratings_count IS NOT NULL
), apps AS (
    SELECT app_id, arg_max(category_name, scraped_at) AS category_name, min(scraped_at) AS first_run, max(scraped_at) AS last_run,
           CAST(arg_max(ratings_count, scraped_at) AS BIGINT) - arg_min(ratings_count, scraped_at) AS ratings_gained
    FROM staged GROUP BY app_id HAVING count(*) > 1
), speed AS (
    SELECT *, ratings_gained / (epoch(last_run - first_run) / 86400) AS gained_per_day FROM apps
)
SELECT *, rank() OVER (PARTITION BY category_name ORDER BY gained_per_day DESC) AS category_rank FROM speed
